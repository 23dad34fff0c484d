"""A small hand-checked warehouse: six customers, five orders, one ingest batch.

Customer 3 is inactive, 4 has no city and 6 has no orders.  Order 3 sits on
the zero boundary; orders 4 ('Concluído' typed with an accent) and 5 (NULL)
both become 'Desconhecido'.  The batch gives the first orders of customer 6,
one of them with an unknown status, and customer 4 gets a city.  All names and
values are made up for the test.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from martkit.context import RunContext
from martkit.plans import marts as M
from martkit.plans.staging import stg_customers, stg_orders

from helpers import D, dec, frame

CTX = RunContext.at("2024-01-10 00:00:00", "golden", "dev")

CUSTOMERS = [
    (1, "Ana Souza", "Ana@Example.COM", "São Paulo", True, D(2023, 1, 10)),
    (2, "João Lima", "joao@example.com", "Recife", True, D(2023, 2, 15)),
    (3, "Carla Dias", "carla@example.com", "Curitiba", False, D(2023, 3, 20)),
    (4, "Davi Reis", "davi@example.com", None, True, D(2023, 4, 25)),
    (5, "Eva Melo", "eva@example.com", "Natal", True, D(2023, 5, 30)),
    (6, "Fábio Luz", "fabio@example.com", "Belém", True, D(2023, 6, 5)),
]
ORDERS = [
    (1, 1, dec("100.00"), "CONCLUIDO", D(2024, 1, 1)),
    (2, 1, dec("50.25"), "Pendente", D(2024, 1, 2)),
    (3, 2, dec("0.00"), "cancelado", D(2024, 1, 2)),
    (4, 2, dec("10.00"), "Concluído", D(2024, 1, 3)),
    (5, 4, dec("20.00"), None, D(2024, 1, 3)),
]
BATCH = [
    (6, dec("12.40"), "PENDENTE"), (6, dec("7.60"), "devolvido"),
    (3, dec("99.99"), "Cancelado"), (1, dec("30.75"), "concluido"),
]


def test_fct_matches_join_then_aggregate_with_repeated_customers(spark):
    """Pre-aggregating before the join gives the same groups as joining first."""
    customers = frame(spark, "raw_customers", CUSTOMERS + [CUSTOMERS[0], (2, "Outro", None, "X", True, None)])
    orders = frame(spark, "raw_orders", ORDERS + [(9, None, dec("5.00"), "pendente", None),
                                                 (10, 99, None, "concluido", None)])
    sc, so = stg_customers(customers, CTX), stg_orders(orders, CTX)
    fast = M.fct_orders(so, sc)
    detail = M.order_detail(so, sc, CTX)
    slow = detail.groupBy("customer_id", "customer_name", "city").agg(
        *[F.sum(F.when(F.col("status") == label, F.col("amount")).otherwise(F.lit(0))).alias(name)
          for name, label in {"amount_completed": "Concluído", "amount_pending": "Pendente",
                              "amount_cancelled": "Cancelado"}.items()])
    key = lambda r: tuple(str(x) for x in r)
    assert sorted(map(tuple, fast.collect()), key=key) == sorted(map(tuple, slow.collect()), key=key)
