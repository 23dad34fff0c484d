-- Raw statuses outside the four standardized labels.
SELECT status, count(*) AS n_rows FROM raw_orders
WHERE status IS NOT NULL AND status NOT IN ('Concluído', 'Pendente', 'Cancelado', 'Desconhecido')
GROUP BY status
