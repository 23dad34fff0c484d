"""Erasing the personal data of customers from every table that holds it.

A customer is found by id and by address: the e-mail addresses that any table ever held for
the id.  Addresses are looked up in all text, such as event bodies that can't be parsed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martkit.sources.scratch import Scratch
from martkit.sources.store import TableStore

_PART = r"\p{L}\p{Nd}._%+\-"
#: A longest run of letters, digits and ._%+-@ that holds an @.
ADDRESS = rf"(?<![{_PART}@])[{_PART}]*+@[{_PART}@]*+"
#: Columns to clear in the rows of an erased customer.
PERSONAL = ("name", "email")


def addresses(text: Column) -> Column:
    """The different addresses of a text as they are written, without dots at their ends."""
    return F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(ADDRESS), F.lit(0)), lambda a: F.btrim(a, F.lit("."))))


def without_addresses(text: Column, found: Column) -> Column:
    """``text`` without the addresses ``found``, given as they are written; text around them stays."""
    def cut(rest: Column, address: Column) -> Column:
        whole = F.concat(F.lit(rf"(?<![{_PART}@])(\.*)\Q"), address, F.lit(rf"\E(?=\.*(?![{_PART}@]))"))
        return F.regexp_replace(rest, whole, F.lit("$1"))
    return F.coalesce(F.aggregate(found, text, cut), text)


def known_addresses(tables: dict[str, DataFrame], asked: DataFrame) -> DataFrame:
    """``customer_id`` and lower-cased ``address`` of the customers ``asked`` for, from all tables with their ids."""
    parts = []
    for table in tables.values():
        if "customer_id" in table.columns:
            email = F.col("email") if "email" in table.columns else F.when(F.col("field") == F.lit("email"), F.col("new_value"))
            parts.append(table.select("customer_id", F.explode(addresses(email)).alias("address")))
    return reduce(DataFrame.unionByName, parts).join(asked, "customer_id", "left_semi") \
        .select("customer_id", F.lower("address").alias("address")).distinct()


def erase_customers(store: TableStore, tables: dict[str, DataFrame], requests: DataFrame) -> DataFrame:
    """Stores each table without the personal data of the customers requested and reports where it was.

    Returns a row per customer and table with data of theirs: how many rows have their id or hold one of their
    addresses.  Rows that hold the same customer and addresses are counted before customers are looked up, so an address that
    many rows and many customers share isn't multiplied out.  Names and e-mails of these customers become NULL, their addresses
    are cut out of all text, and everything else stays.
    """
    scratch = Scratch(store.spark, "erasure")
    asked = scratch.store("asked", requests.select("customer_id").where(F.col("customer_id").isNotNull()).distinct())
    known = scratch.store("known", known_addresses(tables, asked))
    sought = known.select("address").distinct()
    reports = []
    for name, table in tables.items():
        texts = [f.name for f in table.schema.fields if isinstance(f.dataType, T.StringType)]
        # Stored, so that each row keeps its number whoever reads it.
        rows = scratch.store(name, table.withColumn("_row", F.monotonically_increasing_id()))
        held = F.flatten(F.array(*[F.coalesce(addresses(F.col(c)), F.array().cast("array<string>")) for c in texts]))
        found = rows.select("_row", F.explode(held).alias("_written")).withColumn("address", F.lower("_written")) \
            .join(sought, "address").groupBy("_row").agg(F.collect_set("_written").alias("_written"),
                                                         F.array_sort(F.collect_set("address")).alias("_addresses"))
        owner = F.col("customer_id") if "customer_id" in table.columns else F.lit(None).cast("bigint")
        marked = rows.withColumn("_owner", owner).join(asked.select(F.col("customer_id").alias("_asked")),
                                                       F.col("_owner") == F.col("_asked"), "left").join(found, "_row", "left")
        marked = scratch.store(f"{name}_marked", marked)
        scratch.drop(name)
        reports.append(_report(marked, known).select("customer_id", F.lit(name).alias("table_name"), "row_count"))

        cleaned = {c: without_addresses(F.col(c), F.col("_written")) for c in texts}
        personal = F.col("_asked").isNotNull()
        for c in PERSONAL:
            if c in texts:
                cleaned[c] = F.when(~personal, cleaned[c])
        if "field" in texts:
            cleaned["new_value"] = F.when(~(personal & F.coalesce(F.col("field").isin(*PERSONAL), F.lit(False))), cleaned["new_value"])
        store.write(name, marked.select(*[cleaned.get(c, F.col(c)).alias(c) for c in table.columns]))
    report = store.replace("erasure_report", reduce(DataFrame.unionByName, reports))
    scratch.drop("asked", "known", *[f"{name}_marked" for name in tables])
    return report


def _report(marked: DataFrame, known: DataFrame) -> DataFrame:
    """Rows per customer whose id or address they hold; a row with both counts once."""
    alike = marked.where(F.col("_asked").isNotNull() | F.col("_addresses").isNotNull()) \
        .groupBy("_asked", "_addresses").agg(F.count(F.lit(1)).alias("_rows"))
    by_id = alike.where(F.col("_asked").isNotNull()).select(F.col("_asked").alias("customer_id"), "_asked", "_addresses", "_rows")
    by_address = alike.withColumn("address", F.explode("_addresses")).join(known, "address") \
        .select("customer_id", "_asked", "_addresses", "_rows")
    return by_id.unionByName(by_address).distinct().groupBy("customer_id").agg(F.sum("_rows").alias("row_count"))
