-- Orders and amount per order date and standardized status.
SELECT order_date,
       CASE lower(status) WHEN 'concluido' THEN 'Concluído' WHEN 'pendente' THEN 'Pendente'
            WHEN 'cancelado' THEN 'Cancelado' ELSE 'Desconhecido' END AS status,
       count(*) AS order_count, CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount
FROM raw_orders GROUP BY ALL
