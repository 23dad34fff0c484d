"""Runnable jobs: each takes a session and the folder holding the raw tables.

Every job reads its sources through the catalog (declared schemas enforced),
builds its result with the library's operators and models, and returns a
DataFrame.  Jobs that store tables write below a fresh folder under the
session's shared checkpoint folder and return what they read back.

Parameters that a report needs (the run context, a run date, an instant, a
customer key) are keyword arguments with defaults, so that a scheduled run
and a reproducible report use the same code.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.context import RunContext
from martkit.functions.columns import (
    ACCEPTED_STATUSES,
    AMOUNT_BY_RAW_LABEL,
    AMOUNT_BY_STATUS,
    at_midnight,
)
from martkit.functions.columns import cents_to_units as cents_expr
from martkit.operators import history as H
from martkit.operators import quality as Q
from martkit.operators.repair import changed_versions, repair_intervals
from martkit.operators.trail import apply_changes
from martkit.plans import channels as C
from martkit.plans import feed as FD
from martkit.plans import files as FL
from martkit.plans import ingest as I
from martkit.plans import marts as M
from martkit.plans import refresh as R
from martkit.plans.checks import WAREHOUSE_CHECKS
from martkit.plans.clean import publish_clean_marts as publish_clean
from martkit.plans.daily import DailyRuns
from martkit.plans.deliveries import load_deliveries
from martkit.plans.erasure import erase_customers
from martkit.plans.incremental import OrderMarts
from martkit.plans.people import merge_customers
from martkit.plans.refresh import LAYERS, Warehouse, WarehouseSources
from martkit.plans.snapshot import CUSTOMER_COLUMNS, TRACKED, HistoryStore, replay_extracts
from martkit.plans.snapshot import withdraw_extract as without_extract
from martkit.plans.staging import stg_customers as stage_customers
from martkit.plans.staging import stg_orders as stage_orders
from martkit.session import new_work_dir
from martkit.sources.catalog import read_source
from martkit.sources.store import TableStore
from martkit.streaming import feed as SD
from martkit.streaming import files as SF
from martkit.streaming import history as SH
from martkit.streaming.sources import run_available, source_stream

# Run context of reports that do not pass their own: a fixed instant keeps
# staged load times and order ages reproducible between runs.
REPORT_CONTEXT = RunContext.at("2025-01-01 00:00:00", run_id="run-0001", environment="dev")


def _staged(spark: SparkSession, root: str, ctx: RunContext) -> tuple[DataFrame, DataFrame]:
    return (stage_customers(read_source(spark, root, "raw_customers"), ctx),
            stage_orders(read_source(spark, root, "raw_orders"), ctx))


# -- sources and staging ----------------------------------------------------

def source_scan(spark: SparkSession, root: str) -> DataFrame:
    """The order source read by logical name with its declared schema."""
    return read_source(spark, root, "raw_orders")


def stg_customers(spark: SparkSession, root: str, ctx: RunContext = REPORT_CONTEXT) -> DataFrame:
    """Staged customers: name upper-cased, e-mail lower-cased, load time added."""
    return stage_customers(read_source(spark, root, "raw_customers"), ctx)


def stg_orders(spark: SparkSession, root: str, ctx: RunContext = REPORT_CONTEXT) -> DataFrame:
    """Staged orders: status standardized, audit columns added."""
    return stage_orders(read_source(spark, root, "raw_orders"), ctx)


# -- marts ------------------------------------------------------------------

def order_detail(spark: SparkSession, root: str, ctx: RunContext = REPORT_CONTEXT) -> DataFrame:
    """Each staged order with its customer's staged name and city and its age in days."""
    customers, orders = _staged(spark, root, ctx)
    return M.order_detail(orders, customers, ctx)


def fct_orders(spark: SparkSession, root: str, ctx: RunContext = REPORT_CONTEXT) -> DataFrame:
    """Order amounts per customer, name and city, split into completed, pending, cancelled."""
    customers, orders = _staged(spark, root, ctx)
    return M.fct_orders(orders, customers, AMOUNT_BY_STATUS)


def fct_orders_literal(spark: SparkSession, root: str,
                       ctx: RunContext = REPORT_CONTEXT) -> DataFrame:
    """The order fact compared with lower-case unaccented labels: every amount is zero.

    Standardized statuses are accented and capitalized, so these labels never
    match; the job shows what a label mismatch in the fact does.
    """
    customers, orders = _staged(spark, root, ctx)
    return M.fct_orders(orders, customers, AMOUNT_BY_RAW_LABEL)


def dim_customers(spark: SparkSession, root: str, ctx: RunContext = REPORT_CONTEXT) -> DataFrame:
    """Active customers with lifetime order metrics over orders of every status."""
    customers, orders = _staged(spark, root, ctx)
    return M.dim_customers(customers, orders)


def cents_to_units(spark: SparkSession, root: str) -> DataFrame:
    """Order amounts read as cents and converted to currency units."""
    orders = read_source(spark, root, "raw_orders")
    return orders.select("order_id", "amount", cents_expr("amount").alias("amount_units"))


def daily_status_totals(spark: SparkSession, root: str,
                        ctx: RunContext = REPORT_CONTEXT) -> DataFrame:
    """Orders and amount per order date and standardized status."""
    return M.daily_status_totals(stg_orders(spark, root, ctx))


def dedup_orders(spark: SparkSession, root: str) -> DataFrame:
    """The order source without exact repeated rows; conflicting versions of an id stay."""
    return read_source(spark, root, "raw_orders").dropDuplicates()


def approx_daily_buyers(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct buying customers per order day."""
    return M.daily_buyers(read_source(spark, root, "raw_orders"))


def approx_amount_quantiles(spark: SparkSession, root: str,
                            ctx: RunContext = REPORT_CONTEXT) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order amount per status."""
    return M.amount_quantiles(stg_orders(spark, root, ctx))


def missing_order_days(spark: SparkSession, root: str) -> DataFrame:
    """Calendar days without any order between the first and last order date."""
    return M.missing_days(read_source(spark, root, "raw_orders"), "order_date")


# -- data tests -------------------------------------------------------------

def check_unique(spark: SparkSession, root: str, ctx: RunContext = REPORT_CONTEXT) -> DataFrame:
    """Staged customer e-mails held by more than one row."""
    return Q.check_unique(stg_customers(spark, root, ctx), "email")


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Orders without a customer."""
    return Q.check_not_null(read_source(spark, root, "raw_orders"), "customer_id")


def check_accepted_values(spark: SparkSession, root: str) -> DataFrame:
    """Raw order statuses outside the four standardized labels."""
    return Q.check_accepted_values(read_source(spark, root, "raw_orders"), "status",
                                   ACCEPTED_STATUSES)


def check_relationships(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose customer id matches no customer."""
    return Q.check_relationships(read_source(spark, root, "raw_orders"), "customer_id",
                                 read_source(spark, root, "raw_customers"), "customer_id")


def check_amount_positive(spark: SparkSession, root: str) -> DataFrame:
    """Orders with a negative amount (zero and NULL pass)."""
    return Q.check_expression(read_source(spark, root, "raw_orders"), F.col("amount") < 0,
                              ["order_id", "amount"])


def check_ingested(spark: SparkSession, root: str,
                   run_date: dt.date = dt.date(2024, 9, 8)) -> DataFrame:
    """One row with total 0 when no order is dated ``run_date``; no rows otherwise."""
    orders = read_source(spark, root, "raw_orders")
    return Q.count_if_none(orders, F.col("order_date") == F.lit(run_date))


def _checked_models(spark: SparkSession, root: str, ctx: RunContext) -> dict[str, DataFrame]:
    customers, orders = _staged(spark, root, ctx)
    rollup = M.customer_rollup(orders)
    return {
        "stg_customers": customers,
        "stg_orders": orders,
        "dim_customers": M.dim_customers(customers, orders, rollup),
        "fct_orders": M.fct_orders(orders, customers, rollup=rollup),
    }


def quality_report(spark: SparkSession, root: str, ctx: RunContext = REPORT_CONTEXT) -> DataFrame:
    """The 22 data tests over staged models and marts, with failure counts."""
    return Q.run_checks(spark, _checked_models(spark, root, ctx), WAREHOUSE_CHECKS)


def run_named_check(spark: SparkSession, root: str, name: str = "stg_orders.amount.amount_not_negative",
                    ctx: RunContext = REPORT_CONTEXT) -> DataFrame:
    """One data test, chosen as ``model.column.check``; the others don't run."""
    if name not in {c.full_name for c in WAREHOUSE_CHECKS}:
        raise ValueError(f"unknown check {name!r}")
    return Q.run_checks(spark, _checked_models(spark, root, ctx), WAREHOUSE_CHECKS, select=[name])


# -- customer history -------------------------------------------------------

def _work_store(spark: SparkSession, label: str) -> TableStore:
    return TableStore(spark, new_work_dir(spark, label))


def _extracts(spark: SparkSession, root: str) -> DataFrame:
    return read_source(spark, root, "customer_extracts")


def _earliest_extract(extracts: DataFrame) -> tuple[dt.date, DataFrame]:
    first = extracts.agg(F.min("extract_date")).collect()[0][0]
    return first, extracts.where(F.col("extract_date") == F.lit(first)).select(*CUSTOMER_COLUMNS)


def _replayed_history(spark: SparkSession, root: str, label: str) -> HistoryStore:
    history = HistoryStore(_work_store(spark, label))
    history.initialize(read_source(spark, root, "customer_history"))
    replay_extracts(history, _extracts(spark, root))
    return history


def scd2_initial(spark: SparkSession, root: str) -> DataFrame:
    """First snapshot run without stored history: one open version per customer."""
    first, extract = _earliest_extract(_extracts(spark, root))
    H.validate_extract(extract, "customer_id")
    return H.open_versions(extract, dt.datetime.combine(first or dt.date.min, dt.time()))


def scd2_changes(spark: SparkSession, root: str) -> DataFrame:
    """Customers of the earliest extract that are new or changed against stored history."""
    _, extract = _earliest_extract(_extracts(spark, root))
    history = read_source(spark, root, "customer_history")
    return H.changes(history, extract, "customer_id", TRACKED)


def scd2_apply(spark: SparkSession, root: str) -> DataFrame:
    """One snapshot run of the earliest extract over the stored history."""
    first, extract = _earliest_extract(_extracts(spark, root))
    history = HistoryStore(_work_store(spark, "scd2_apply"))
    history.initialize(read_source(spark, root, "customer_history"))
    if first is not None:
        history.apply(extract, dt.datetime.combine(first, dt.time()))
    return history.read()


def replay_customer_extracts(spark: SparkSession, root: str) -> DataFrame:
    """Every customer extract applied in date order, one run each, over stored history."""
    return _replayed_history(spark, root, "replay_customer_extracts").read()


def prune_history_runs(spark: SparkSession, root: str, keep: int = 3) -> DataFrame:
    """The whole customer history as it stood after each of the last ``keep`` extracts; older copies are deleted."""
    history = _replayed_history(spark, root, "prune_history_runs")
    history.prune(keep)
    kept = [history.read_after(run).select(F.lit(run.date()).alias("run_date"), "*") for run in history.retained_runs(keep)]
    return reduce(DataFrame.unionByName, kept, history.read().limit(0).select(F.lit(None).cast("date").alias("run_date"), "*"))


def repair_history(spark: SparkSession, root: str) -> DataFrame:
    """An older customer history without overlaps and side-by-side open versions; lookups as of any instant stay.

    The versions that were cut, split or removed are stored beside it as ``changed_versions``.
    """
    store = _work_store(spark, "repair_history")
    before = store.replace("legacy_history", read_source(spark, root, "legacy_history"))
    after = store.replace("legacy_history", repair_intervals(before, "customer_id"))
    store.write("changed_versions", changed_versions(before, after, "customer_id"))
    return after


def withdraw_extract(spark: SparkSession, root: str, day: dt.date = dt.date(2024, 12, 28)) -> DataFrame:
    """The customer history without the effects of a faulty extract; the history mart is published from it."""
    history = _replayed_history(spark, root, "withdraw_extract")
    corrected = without_extract(history, _extracts(spark, root), day)
    history.store.write("dim_customers_history", M.dim_customers_history(corrected.read()), sort_by=["customer_id", "valid_from"])
    return corrected.read()


def track_customer_updates(spark: SparkSession, root: str) -> DataFrame:
    """The replayed customer history with each point update as a version that starts at its own time."""
    history = _replayed_history(spark, root, "track_customer_updates")
    changes = I.timed_changes(read_source(spark, root, "customer_updates"))
    trail = HistoryStore(history.store, "customer_trail")
    trail.initialize(apply_changes(history.read(), changes, "customer_id", I.UPDATABLE_FIELDS, TRACKED))
    return trail.read()


def merge_duplicate_customers(spark: SparkSession, root: str) -> DataFrame:
    """People behind the customer ids: ids that ever shared an e-mail address, with their orders together."""
    tables = [read_source(spark, root, n) for n in ("raw_customers", "customer_extracts", "customer_history")]
    return merge_customers(tables, read_source(spark, root, "raw_orders"))


def erase_customer_data(spark: SparkSession, root: str) -> DataFrame:
    """Names and e-mail addresses of customers who asked for it removed from all tables; where they were found."""
    names = ("raw_customers", "customer_extracts", "customer_history", "legacy_history", "customer_updates", "order_payloads")
    return erase_customers(_work_store(spark, "erase_customer_data"), {n: read_source(spark, root, n) for n in names},
                           read_source(spark, root, "erasure_requests"))


def dim_customers_history(spark: SparkSession, root: str) -> DataFrame:
    """History mart over the replayed snapshot, stored sorted by customer and start."""
    history = _replayed_history(spark, root, "dim_customers_history")
    mart = M.dim_customers_history(history.read())
    return history.store.replace("dim_customers_history", mart,
                                 sort_by=["customer_id", "valid_from"])


def key_history(spark: SparkSession, root: str, customer_id: int = 1) -> DataFrame:
    """All stored versions of one customer, numbered in time order."""
    history = read_source(spark, root, "customer_history")
    one = history.where(F.col("customer_id") == F.lit(customer_id))
    return H.number_versions(one, "customer_id").orderBy("version_no")


def scd2_as_of(spark: SparkSession, root: str,
               instant: dt.datetime = dt.datetime(2024, 6, 30)) -> DataFrame:
    """The version of each customer in force at ``instant``."""
    return H.as_of(read_source(spark, root, "customer_history"), instant)


def scd2_join_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Each order with the customer version in force at its order date."""
    orders = read_source(spark, root, "raw_orders")
    history = read_source(spark, root, "customer_history")
    joined = H.join_as_of(orders, history, "customer_id", at_midnight("order_date"),
                          {"city_at_order": "city", "is_active_at_order": "is_active",
                           "version_valid_from": "valid_from"})
    return joined.select("order_id", "customer_id", "order_date", "amount", "city_at_order",
                         "is_active_at_order", "version_valid_from")


def dim_customers_as_of(spark: SparkSession, root: str, day: dt.date = dt.date(2024, 6, 30),
                        ctx: RunContext = REPORT_CONTEXT) -> DataFrame:
    """The active-customer mart as it stood on ``day``."""
    return M.dim_customers_as_of(read_source(spark, root, "customer_history"),
                                 stg_orders(spark, root, ctx), day)


def extract_diff(spark: SparkSession, root: str) -> DataFrame:
    """Keys added, removed or changed between consecutive customer extracts."""
    return H.consecutive_diff(_extracts(spark, root), "extract_date", "customer_id",
                              ["name", "email", "city", "is_active", "signup_date"])


def count_snapshot_versions(spark: SparkSession, root: str) -> DataFrame:
    """Versions, open versions and customers in the replayed snapshot."""
    history = _replayed_history(spark, root, "count_snapshot_versions").read()
    return history.agg(F.count(F.lit(1)).alias("versions"),
                       F.count_if(F.col("valid_to").isNull()).alias("open_versions"),
                       F.count_distinct("customer_id").alias("customers"))


def check_history_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Overlapping, empty or gapped intervals and extra open versions in stored history."""
    return H.interval_problems(read_source(spark, root, "customer_history"), "customer_id")


def deleted_but_open(spark: SparkSession, root: str) -> DataFrame:
    """Open versions of customers missing from the latest extract, with when they were last seen."""
    history = _replayed_history(spark, root, "deleted_but_open").read()
    return H.missing_but_open(history, _extracts(spark, root), "customer_id", "extract_date")


def snapshot_raw_customers(spark: SparkSession, root: str,
                           ctx: RunContext = REPORT_CONTEXT) -> DataFrame:
    """The live customer source applied to stored history at the run instant.

    Rows without a key are skipped.  A key held by different rows fails the
    run before anything is written; the result is then empty.
    """
    source = (read_source(spark, root, "raw_customers")
              .where(F.col("customer_id").isNotNull()).select(*CUSTOMER_COLUMNS))
    history = HistoryStore(_work_store(spark, "snapshot_raw_customers"))
    history.initialize(read_source(spark, root, "customer_history"))
    try:
        history.apply(source, ctx.run_ts)
    except H.ConflictingRows:
        return spark.createDataFrame([], history.read().schema)
    return history.read()


# -- ingest -----------------------------------------------------------------

def replayed_batches(spark: SparkSession, root: str) -> DataFrame:
    """Insert batches loaded more than once, and whether the loads hold the same rows."""
    return I.replayed_batches(read_source(spark, root, "order_batches"))


def late_batch_orders(spark: SparkSession, root: str) -> DataFrame:
    """Per batch date: rows, rows dated before the batch, how late, undated rows."""
    return I.late_batch_rows(read_source(spark, root, "order_batches"))


def assign_order_ids(spark: SparkSession, root: str) -> DataFrame:
    """Latest load of each batch with fresh order ids above every existing id."""
    rows = I.latest_loads(read_source(spark, root, "order_batches")).drop("loaded_at")
    numbered = I.assign_ids(read_source(spark, root, "raw_orders"), rows)
    return numbered.select("order_id", "batch_id", "customer_id", "amount", "status", "order_date")


def append_orders(spark: SparkSession, root: str) -> DataFrame:
    """The order source with every batch row appended (replays included), ids NULL."""
    store = _work_store(spark, "append_orders")
    store.append("raw_orders", read_source(spark, root, "raw_orders"), "base")
    return I.append_orders(store, "raw_orders", read_source(spark, root, "order_batches"))


def replace_order_batch(spark: SparkSession, root: str) -> DataFrame:
    """Batch-partitioned order area after every load, each load replacing its batch."""
    area = new_work_dir(spark, "replace_order_batch") + "/order_area"
    I.replace_batches(area, read_source(spark, root, "order_batches"))
    return I.read_batches(spark, area)


def update_customers(spark: SparkSession, root: str) -> DataFrame:
    """The customer source after the winning point updates, stored as a new version.

    Updates that set no value are stored beside it, with the reason, as ``invalid_customer_updates``.
    """
    store = _work_store(spark, "update_customers")
    customers = read_source(spark, root, "raw_customers")
    updates = read_source(spark, root, "customer_updates")
    store.write("invalid_customer_updates", I.invalid_updates(customers, updates))
    return store.replace("raw_customers", I.apply_updates(customers, updates))


def invalid_customer_updates(spark: SparkSession, root: str) -> DataFrame:
    """Point updates that set no value, with the first reason."""
    return I.invalid_updates(read_source(spark, root, "raw_customers"),
                             read_source(spark, root, "customer_updates"))


def quarantine_orders(spark: SparkSession, root: str) -> DataFrame:
    """Order rows breaking at least one rule, with every rule they break.

    One pass tags every row and writes clean and quarantined rows as the two
    partitions of one table; the quarantined partition is returned.
    """
    area = new_work_dir(spark, "quarantine_orders") + "/orders_checked"
    tagged = I.order_reasons(read_source(spark, root, "raw_orders"),
                             read_source(spark, root, "raw_customers"))
    tagged = tagged.withColumn("quarantined", F.size("reasons") > 0)
    tagged.write.partitionBy("quarantined").parquet(area)
    return spark.read.schema(tagged.schema).parquet(area).where("quarantined").select(
        "order_id", "customer_id", "amount", "status", "order_date", "reasons")


def materialize_table(spark: SparkSession, root: str) -> DataFrame:
    """The customer source stored as a table, rebuilt once from its own content."""
    store = _work_store(spark, "materialize_table")
    first = store.replace("raw_customers", read_source(spark, root, "raw_customers"))
    return store.replace("raw_customers", first)


# -- order-event feed -------------------------------------------------------

def json_extract(spark: SparkSession, root: str) -> DataFrame:
    """Typed fields of each JSON order event; bad or missing input gives NULL."""
    return FD.extract_fields(read_source(spark, root, "order_payloads"))


def json_flatten(spark: SparkSession, root: str) -> DataFrame:
    """One row per status-history element of each valid order event."""
    return FD.flatten_history(read_source(spark, root, "order_payloads"))


def order_status_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Counts of each status-to-status step of the orders in the feed."""
    return FD.status_transitions(read_source(spark, root, "order_payloads"))


def payload_orphan_customers(spark: SparkSession, root: str) -> DataFrame:
    """Customer ids named by valid order events that the customer source lacks."""
    return FD.orphan_customers(read_source(spark, root, "order_payloads"),
                               read_source(spark, root, "raw_customers"))


def upsert_orders(spark: SparkSession, root: str) -> DataFrame:
    """The order source with the latest state of each order from the feed merged in."""
    store = _work_store(spark, "upsert_orders")
    store.write("raw_orders", read_source(spark, root, "raw_orders"))
    merged = FD.merge_orders(store.read("raw_orders"), read_source(spark, root, "order_payloads"))
    return store.replace("raw_orders", merged)


# -- landed files -----------------------------------------------------------

def _load_landed(spark: SparkSession, root: str, label: str) -> tuple[DataFrame, DataFrame]:
    area = new_work_dir(spark, label) + "/landed_orders"
    return FL.load_files(read_source(spark, root, "landed_files"), area)


def bulk_load(spark: SparkSession, root: str) -> DataFrame:
    """Typed order rows loaded from landed CSV and JSON-lines files."""
    return _load_landed(spark, root, "bulk_load")[0]


def bulk_load_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Landed lines that could not become order rows, with the first reason."""
    return _load_landed(spark, root, "bulk_load_rejects")[1]


def load_complete_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Order rows of partner files: the newest complete delivery of each file, corrections included."""
    return load_deliveries(_work_store(spark, "load_complete_deliveries"), read_source(spark, root, "delivery_manifests"),
                           read_source(spark, root, "delivery_lines"))


# -- continuous jobs --------------------------------------------------------

def _stream_dirs(spark: SparkSession, label: str) -> tuple[TableStore, str]:
    work = new_work_dir(spark, label)
    return TableStore(spark, work + "/tables"), work + "/checkpoint"


def continuous_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Landed order files loaded once each as they land; the loaded rows."""
    store, checkpoint = _stream_dirs(spark, "continuous_ingest")
    ingest = SF.FileIngest(store)
    run_available(source_stream(spark, root, "landed_files"), ingest.handle, checkpoint,
                  "continuous_ingest")
    return ingest.loaded()


def stream_customer_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per-customer order amounts by status, kept current as order files land."""
    store, checkpoint = _stream_dirs(spark, "stream_customer_totals")
    ingest = SF.FileIngest(store, with_totals=True)
    run_available(source_stream(spark, root, "landed_files"), ingest.handle, checkpoint,
                  "stream_customer_totals")
    return ingest.totals()


def stream_order_state(spark: SparkSession, root: str) -> DataFrame:
    """Latest status and amount per order, kept current from the event feed."""
    store, checkpoint = _stream_dirs(spark, "stream_order_state")
    state = SD.OrderState(store)
    run_available(source_stream(spark, root, "order_payloads"), state.handle, checkpoint,
                  "stream_order_state")
    return state.result()


def stream_daily_amounts(spark: SparkSession, root: str) -> DataFrame:
    """Event-time daily totals per status from the feed; events over 48 hours late set aside."""
    store, checkpoint = _stream_dirs(spark, "stream_daily_amounts")
    daily = SD.DailyAmounts(store)
    run_available(source_stream(spark, root, "order_payloads"), daily.handle, checkpoint,
                  "stream_daily_amounts")
    return daily.result()


def stream_quarantine_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Payloads of the event feed that fail validation, with a reason."""
    store, checkpoint = _stream_dirs(spark, "stream_quarantine_payloads")
    validation = SD.PayloadValidation(store)
    run_available(source_stream(spark, root, "order_payloads"), validation.handle, checkpoint,
                  "stream_quarantine_payloads")
    return validation.quarantined()


def continuous_history(spark: SparkSession, root: str) -> DataFrame:
    """Customer history kept current as daily extracts arrive on a stream."""
    store, checkpoint = _stream_dirs(spark, "continuous_history")
    history = HistoryStore(store)
    history.initialize(read_source(spark, root, "customer_history"))
    job = SH.ContinuousHistory(history)
    run_available(source_stream(spark, root, "customer_extracts"), job.handle, checkpoint,
                  "continuous_history")
    return history.read()


# -- refresh runs -----------------------------------------------------------

def _raw_sources(spark: SparkSession, root: str) -> WarehouseSources:
    return WarehouseSources(
        customers=lambda: read_source(spark, root, "raw_customers"),
        orders=lambda: read_source(spark, root, "raw_orders"),
        history=lambda: read_source(spark, root, "customer_history"),
        extracts=lambda: read_source(spark, root, "customer_extracts"))


def refresh_layers(spark: SparkSession, root: str, ctx: RunContext = REPORT_CONTEXT,
                   layers: tuple[str, ...] = LAYERS) -> DataFrame:
    """Daily refresh of every layer, then the 22 checks over what was built."""
    warehouse = Warehouse(spark, new_work_dir(spark, "refresh_layers"), ctx)
    return warehouse.refresh_layers(_raw_sources(spark, root), layers)


def refresh_gated(spark: SparkSession, root: str, ctx: RunContext = REPORT_CONTEXT) -> DataFrame:
    """Model-by-model refresh publishing only models whose checks and inputs pass."""
    warehouse = Warehouse(spark, new_work_dir(spark, "refresh_gated"), ctx)
    return warehouse.refresh_gated(_raw_sources(spark, root))


def ingest_and_refresh(spark: SparkSession, root: str,
                       run_date: dt.date = dt.date(2024, 12, 31),
                       ctx: RunContext = REPORT_CONTEXT) -> DataFrame:
    """Daily end-to-end run: append batches, apply updates, check arrival, refresh, count."""
    warehouse = Warehouse(spark, new_work_dir(spark, "ingest_and_refresh"), ctx)
    return R.ingest_and_refresh(warehouse, _raw_sources(spark, root),
                                read_source(spark, root, "order_batches"),
                                read_source(spark, root, "customer_updates"), run_date)


def preview_mart_changes(spark: SparkSession, root: str, run_date: dt.date = dt.date(2024, 12, 31),
                         ctx: RunContext = REPORT_CONTEXT) -> DataFrame:
    """Customers of the active-customer mart that the ingest of ``run_date`` would add, remove or change.

    Nothing is stored: both builds of the mart are compared as they are computed.
    """
    customers, orders = read_source(spark, root, "raw_customers"), read_source(spark, root, "raw_orders")
    arriving = (I.latest_loads(read_source(spark, root, "order_batches"))
                .where(F.col("batch_date") == F.lit(run_date))
                .select(F.lit(None).cast("bigint").alias("order_id"),
                        "customer_id", "amount", "status", "order_date"))
    updated = I.apply_updates(customers, read_source(spark, root, "customer_updates"))
    before = M.dim_customers(stage_customers(customers, ctx), stage_orders(orders, ctx))
    after = M.dim_customers(stage_customers(updated, ctx), stage_orders(orders.unionByName(arriving), ctx))
    return M.mart_changes(before, after)


def catch_up_runs(spark: SparkSession, root: str, folder: str | None = None, max_days: int | None = None,
                  ctx: RunContext = REPORT_CONTEXT) -> DataFrame:
    """Every day with order batches or a customer extract, run in order with kept state; one row per day run.

    With the same ``folder`` a later call goes on where the last one ended.  ``max_days`` limits how many new
    days a call runs.
    """
    warehouse = Warehouse(spark, folder or new_work_dir(spark, "catch_up_runs"), ctx)
    return DailyRuns(warehouse, _raw_sources(spark, root), read_source(spark, root, "order_batches")).catch_up(max_days)


def refresh_incremental(spark: SparkSession, root: str, folder: str | None = None, max_loads: int | None = None,
                        ctx: RunContext = REPORT_CONTEXT) -> DataFrame:
    """The active-customer mart after every load of order batches, each taken in without reading stored orders again.

    With the same ``folder`` a later call takes in only the loads that are new.  ``max_loads`` limits how many.
    """
    warehouse = Warehouse(spark, folder or new_work_dir(spark, "refresh_incremental"), ctx)
    marts = OrderMarts(warehouse, read_source(spark, root, "raw_customers"))
    marts.start(read_source(spark, root, "raw_orders"))
    marts.take_in(read_source(spark, root, "order_batches"), max_loads)
    return warehouse.store.read("dim_customers")


def publish_clean_marts(spark: SparkSession, root: str, ctx: RunContext = REPORT_CONTEXT) -> DataFrame:
    """The order fact of the rows that pass every rule; the others are stored with the rules that they break."""
    warehouse = Warehouse(spark, new_work_dir(spark, "publish_clean_marts"), ctx)
    return publish_clean(warehouse, read_source(spark, root, "raw_customers"),
                         read_source(spark, root, "raw_orders"))["fct_orders"]


def unify_order_channels(spark: SparkSession, root: str) -> DataFrame:
    """Order totals per customer over stored orders, insert batches, landed files and the event feed."""
    names = ("raw_orders", "order_batches", "landed_files", "order_payloads")
    orders = C.unify_orders(_work_store(spark, "unify_order_channels"), *(read_source(spark, root, n) for n in names))
    return C.customer_totals(orders)


# -- reports of this library ------------------------------------------------

def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """How many customers keep buying, by the month of their first order."""
    return M.cohort_retention(read_source(spark, root, "raw_orders"))


def snapshot_run_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per day of the replayed snapshot: versions opened, new customers, versions closed."""
    history = _replayed_history(spark, root, "snapshot_run_summary").read()
    return H.run_summary(history, "customer_id")


def city_order_summary(spark: SparkSession, root: str, ctx: RunContext = REPORT_CONTEXT) -> DataFrame:
    """Active customers, buyers, orders and amount per city of the customer dimension."""
    return M.city_summary(dim_customers(spark, root, ctx))
