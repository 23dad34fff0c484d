"""Loading staged data files (CSV, JSON lines, Parquet) with a declared schema.

Text formats are read in PERMISSIVE mode with a corrupt-record column, so a
malformed line does not fail the load: it is returned separately, with its
text, for a quarantine.  Parquet files are checked against the declared
schema like any other source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martkit.sources.catalog import check_schema

CORRUPT = "_corrupt_record"


def load_files(spark: SparkSession, path: str, fmt: str, schema: T.StructType, area: str,
               header: bool = True) -> tuple[DataFrame, DataFrame]:
    """Loads files into ``area``: rows that parse under ``schema``, and rejected lines.

    One pass writes ``<area>/outcome=loaded`` and ``<area>/outcome=rejected``
    (the file path and the raw line); both are returned as read back.
    Parquet files are checked against the schema and have no line rejects.
    """
    if fmt == "parquet":
        check_schema(spark.read.parquet(path).schema, schema, f"files at {path}")
        parsed = spark.read.schema(schema).parquet(path).withColumn(CORRUPT, F.lit(None).cast("string"))
    elif fmt in ("csv", "json"):
        with_corrupt = T.StructType(schema.fields + [T.StructField(CORRUPT, T.StringType())])
        reader = (spark.read.schema(with_corrupt).option("mode", "PERMISSIVE")
                  .option("columnNameOfCorruptRecord", CORRUPT))
        if fmt == "csv":
            reader = reader.option("header", str(header).lower()).option("enforceSchema", "false")
        parsed = reader.format(fmt).load(path)
    else:
        raise ValueError(f"unsupported format {fmt!r}")
    outcome = F.when(F.col(CORRUPT).isNull(), F.lit("loaded")).otherwise(F.lit("rejected"))
    (parsed.withColumn("file", F.input_file_name()).withColumn("outcome", outcome)
     .write.mode("append").partitionBy("outcome").parquet(area))
    every = spark.read.option("basePath", area).parquet(area)
    loaded = every.where(F.col("outcome") == "loaded").select(*schema.fieldNames())
    rejected = every.where(F.col("outcome") == "rejected").select("file", F.col(CORRUPT).alias("line"))
    return loaded, rejected
