"""Star loads beside the plain one: bringing a star up to date, and building one from the change log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloader.operators import changes, documents, fold
from starloader.operators import warehouse as W
from starloader.plans.warehouse_jobs import DIM_TARGETS, INCREMENT_CUTOFF, LoadedStar, StarLoad, lake_before
from starloader.session import job, scratch_path
from starloader.sources.tables import append_table, overwrite_table, read_change_log, read_lake
from starloader.streaming.buckets import commit, last_batch, load_versions, read_buckets, save_versions, write_buckets

FACTS = "sk_client long, sk_product long, sk_employee long, sk_office long, sk_order_time long, price_one double, quantity long"

#: Columns of the shop's collections in the lakehouse, by type: b bigint, d double, s string, t timestamp.
COLLECTION_COLUMNS = {
    "offices": "b office_id, s city, s phone, s address_line_1, s address_line_2, s state, s country, s zip_code, s territory",
    "employees": "b employee_id, s last_name, s first_name, b extension, s email, b office_id, s reports_to, s job_name, s school",
    "clients": "b client_id, s client_name, s last_name, s first_name, s phone, s address_line_1, s address_line_2, s city, s state, "
               "s zip_code, s country, b sales_rep_employee_id, d credit_limit",
    "products": "s product_id, s product_name, s product_line, s product_scale, s supplier, s description, b stock, d price, d MSRP",
    "productlines": "s product_line, s description",
    "orders": "b order_id, t order_date, t required_date, t shipped_date, s status, s comments, b client_id",
    "orderdetails": "b order_id, s product_id, b quantity, d price_one, b order_line",
    "payments": "b client_id, s check_id, t payment_date, d amount",
}
_TYPES = {"b": "bigint", "d": "double", "s": "string", "t": "timestamp"}


# --- bringing a star up to date ------------------------------------------------------

def fact_table(spark: SparkSession, out: str) -> DataFrame:
    """The fact table under ``out`` as of its last refresh that changed it."""
    return read_buckets(spark, out, "fact_table", FACTS, load_versions(spark, out, last_batch(spark, out))).drop("bucket")


def _digests(facts: DataFrame) -> dict[int, tuple]:
    """Number of rows and sum of their hashes for every month: equal if the months hold the same rows, in any order."""
    value = F.xxhash64(*[c for c in facts.columns if c != "bucket"]).cast("decimal(38,0)")
    return {r.bucket: (r.n, r.total) for r in facts.groupBy("bucket").agg(F.count("*").alias("n"), F.sum(value).alias("total")).collect()}


def refresh_star(spark: SparkSession, folder: str, out: str, lake: dict[str, DataFrame] | None = None) -> list[int]:
    """Load the star under ``out``, or bring it up to date with its sources, which may have grown or changed.

    Rows in a dimension or the calendar keep their keys; new ones are appended. The fact table
    is kept by month: only months whose lines are not the same any more are written again, so
    no line is doubled and a run without news writes no facts. Returns the months written, as
    year * 12 + month. A run that stopped half-way is made good by the next one.
    """
    load = StarLoad(spark, folder, lake)
    previous = last_batch(spark, out)
    run = 0 if previous is None else previous + 1
    keys = {}
    for key, target in DIM_TARGETS.items():
        rows, path = load.dimension_rows(target), f"{out}/{target}"
        if rows is None:
            continue
        append_table(W.load_dimension(W.target_spec(load.star, target), rows.limit(0)), path)  # readers find a table from the start
        append_table(W.incremental_load(spark.read.parquet(path), rows, W.target_spec(load.star, target)), path)
        keys[key] = spark.read.parquet(path)
    calendar, path = load.calendar(), f"{out}/dim_time"
    if previous is None:
        overwrite_table(calendar, path)
    else:
        append_table(W.calendar_growth(spark.read.parquet(path), calendar), path)
    looked_up = f"{out}/fact_keys/batch_id={run}"
    overwrite_table(load.looked_up(keys, spark.read.parquet(path)), looked_up)
    accepted, rejected = W.validate_keys(spark.read.parquet(looked_up))
    overwrite_table(rejected, f"{out}/fact_rejects/batch_id={run}")
    days = spark.read.parquet(path).select(F.col("sk_time").alias("sk_order_time"), (F.year("date") * 12 + F.month("date")).alias("bucket"))
    facts = accepted.join(days, "sk_order_time").select(*accepted.columns, "bucket")
    versions = load_versions(spark, out, previous)
    before, now = _digests(read_buckets(spark, out, "fact_table", FACTS, versions)), _digests(facts)
    changed = sorted(month for month, digest in now.items() if before.get(month) != digest)
    if changed:
        write_buckets(facts.where(F.col("bucket").isin(changed)), out, "fact_table", run)
    save_versions(spark, out, run, {month: run if month in changed else versions[month] for month in now})
    commit(spark, out, run)
    return changed


@job
def star_refresh(spark: SparkSession, folder: str, cutoff: dt.datetime = INCREMENT_CUTOFF) -> DataFrame:
    """The fact table after a load of the orders and payments before ``cutoff`` and a refresh with all of them."""
    out, lake = scratch_path(spark, "star_refresh"), read_lake(spark, folder)
    refresh_star(spark, folder, out, lake_before(lake, cutoff))
    refresh_star(spark, folder, out, lake)
    return fact_table(spark, out)


@job
def star_load_audit(spark: SparkSession, folder: str) -> DataFrame:
    """How many order lines a star load takes, and why it leaves out the others."""
    lake = read_lake(spark, folder)
    return W.load_audit(*[lake[name] for name in ("orders", "orderdetails", "clients", "employees", "offices", "products")])


# --- from the change log to the star -------------------------------------------------

def lake_from_changes(spark: SparkSession, folder: str, out: str) -> dict[str, DataFrame]:
    """Typed tables of the shop's live documents, written under ``out`` from one parse and one fold of the change log.

    A value that fails its column's cast is null. Messages that cannot be applied go to ``dead_letter``.
    """
    events, dead = changes.split_messages(read_change_log(spark, folder))
    overwrite_table(dead, f"{out}/dead_letter")
    events = events.where(F.col("collection").isin(*COLLECTION_COLUMNS))
    alive = fold.alive_documents(events)
    overwrite_table(alive, f"{out}/documents")
    alive = spark.read.parquet(f"{out}/documents")
    overwrite_table(fold.fold_fields(events), f"{out}/fields")
    fields, lake = spark.read.parquet(f"{out}/fields"), {}
    for name, columns in COLLECTION_COLUMNS.items():
        typed = [(column, _TYPES[kind]) for kind, column in (c.split() for c in columns.split(", "))]
        ids = alive.where(F.col("collection") == name).select("doc_id")
        table = ids.join(documents.declared_columns(documents.collection_fields(fields, name), typed), "doc_id", "left")
        overwrite_table(table.drop("doc_id"), f"{out}/{name}")
        lake[name] = spark.read.parquet(f"{out}/{name}")
    return lake


@job
def star_from_changes(spark: SparkSession, folder: str) -> DataFrame:
    """The facts of a star built from the change log alone, with the natural keys of their dimensions."""
    star = LoadedStar(spark, folder, lake_from_changes(spark, folder, scratch_path(spark, "lake")))
    facts = star.table("fact_table")
    for key, target in DIM_TARGETS.items():
        facts = facts.join(star.table(target).select(f"sk_{key}", f"{key}_id"), f"sk_{key}")
    days = star.table("dim_time").select(F.col("sk_time").alias("sk_order_time"), F.col("date").alias("order_date"))
    return facts.join(days, "sk_order_time").select("client_id", "product_id", "employee_id", "office_id", "order_date", "price_one", "quantity")
