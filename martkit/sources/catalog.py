"""Declared raw sources and schema-enforcing reads.

A source is addressed by a logical name; the catalog resolves it to a Parquet
location below a root folder and reads it with its declared ``StructType``.
A stored column that is missing or has another type fails the read, instead
of silently coming back as NULL or converted values.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

AMOUNT = T.DecimalType(18, 2)
_FOOTERS_AT_A_TIME = 16


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


CUSTOMER_COLUMNS = (
    ("customer_id", T.LongType()),
    ("name", T.StringType()),
    ("email", T.StringType()),
    ("city", T.StringType()),
    ("is_active", T.BooleanType()),
    ("signup_date", T.DateType()),
)

ORDER_COLUMNS = (
    ("order_id", T.LongType()),
    ("customer_id", T.LongType()),
    ("amount", AMOUNT),
    ("status", T.StringType()),
    ("order_date", T.DateType()),
)

SOURCES: dict[str, T.StructType] = {
    "raw_customers": _schema(*CUSTOMER_COLUMNS),
    "raw_orders": _schema(*ORDER_COLUMNS),
    "customer_extracts": _schema(("extract_date", T.DateType()), *CUSTOMER_COLUMNS),
    "customer_history": _schema(
        *CUSTOMER_COLUMNS,
        ("valid_from", T.TimestampNTZType()),
        ("valid_to", T.TimestampNTZType()),
    ),
    "legacy_history": _schema(
        *CUSTOMER_COLUMNS,
        ("valid_from", T.TimestampNTZType()),
        ("valid_to", T.TimestampNTZType()),
    ),
    "customer_updates": _schema(
        ("update_id", T.LongType()),
        ("updated_at", T.TimestampNTZType()),
        ("customer_id", T.LongType()),
        ("field", T.StringType()),
        ("new_value", T.StringType()),
    ),
    "erasure_requests": _schema(
        ("request_id", T.LongType()),
        ("requested_at", T.TimestampNTZType()),
        ("customer_id", T.LongType()),
    ),
    "order_batches": _schema(
        ("batch_id", T.LongType()),
        ("batch_date", T.DateType()),
        ("loaded_at", T.TimestampNTZType()),
        ("customer_id", T.LongType()),
        ("amount", AMOUNT),
        ("status", T.StringType()),
        ("order_date", T.DateType()),
    ),
    "order_payloads": _schema(
        ("payload_id", T.LongType()),
        ("received_at", T.TimestampNTZType()),
        ("source", T.StringType()),
        ("body", T.StringType()),
    ),
    "delivery_manifests": _schema(
        ("delivery_id", T.LongType()),
        ("file_name", T.StringType()),
        ("line_count", T.LongType()),
        ("sent_at", T.TimestampNTZType()),
    ),
    "delivery_lines": _schema(
        ("delivery_id", T.LongType()),
        ("line_no", T.IntegerType()),
        ("received_at", T.TimestampNTZType()),
        ("line", T.StringType()),
    ),
    "landed_files": _schema(
        ("file_name", T.StringType()),
        ("arrived_at", T.TimestampNTZType()),
        ("line_no", T.IntegerType()),
        ("line", T.StringType()),
    ),
}


class SchemaMismatch(ValueError):
    """A stored table does not carry the declared columns and types."""


def source_path(root: str, name: str) -> str:
    """Storage location of a logical source below ``root``."""
    if name not in SOURCES:
        raise KeyError(f"unknown source {name!r}; declared: {sorted(SOURCES)}")
    return f"{root.rstrip('/')}/{name}.parquet"


def check_schema(found: T.StructType, declared: T.StructType, label: str) -> None:
    """Raise when a declared column is missing or stored with another type."""
    stored = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        if field.name not in stored:
            problems.append(f"missing column {field.name}")
        elif stored[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {stored[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{label}: " + "; ".join(problems))


_checked: dict[tuple[str, int, int], T.StructType] = {}


def _stored_schemas(spark: SparkSession, path: str) -> dict[str, T.StructType]:
    """The schema of every Parquet file at ``path``, remembered while the file is unchanged.

    Each footer is read by a task of its own, several at a time.
    """
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    listed, files = fs.listFiles(jpath, True), {}
    while listed.hasNext():
        status = listed.next()
        below = status.getPath().toString()[len(fs.makeQualified(jpath).toString()):]
        if status.getLen() and not any(part.startswith(("_", ".")) for part in below.split("/")):
            name = status.getPath().toString()
            files[name] = (name, status.getModificationTime(), status.getLen())
    new = [name for name, key in files.items() if key not in _checked]
    with ThreadPoolExecutor(_FOOTERS_AT_A_TIME) as pool:
        for name, schema in zip(new, pool.map(lambda f: spark.read.parquet(f).schema, new), strict=True):
            _checked[files[name]] = schema
    return {name: _checked[key] for name, key in files.items()}


def read_source(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a raw source by logical name, enforcing its declared schema.

    The footer of every file is checked, since a column that only some files lack would
    read as NULL there.  The data is then read with the declared schema, so only declared
    columns are scanned.
    """
    path = source_path(root, name)
    declared = SOURCES[name]
    for file, stored in _stored_schemas(spark, path).items():
        check_schema(stored, declared, f"source {name} at {file}")
    return spark.read.schema(declared).parquet(path)
