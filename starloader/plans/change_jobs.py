"""Jobs over the change log: decoding, folding and monitoring.

Each job takes a Spark session and the folder holding the tables and
returns a DataFrame; nothing is collected.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloader.operators import changes, fold, history, monitoring
from starloader.sources.tables import overwrite_table, read_change_log
from starloader.session import job, scratch_path

POINT_IN_TIME = dt.datetime(2023, 7, 1, tzinfo=dt.timezone.utc)


def decoded_events(spark: SparkSession, folder: str, dedupe: bool = True) -> DataFrame:
    return changes.decode(read_change_log(spark, folder), dedupe=dedupe)


@job
def cdc_unwrap_envelope(spark: SparkSession, folder: str) -> DataFrame:
    """Payload text of every distinct message."""
    return changes.unwrap_envelope(changes.distinct_messages(read_change_log(spark, folder)))


@job
def cdc_decode_change(spark: SparkSession, folder: str) -> DataFrame:
    """Usable change events with operation, document id, images and patch."""
    return decoded_events(spark, folder).select(
        "topic", "collection", "doc_id", "seq", "part", "op", "before", "after", "patch", "removed", "ts", "src_ts")


@job
def cdc_route_collection(spark: SparkSession, folder: str) -> DataFrame:
    """The collection table each usable event goes to."""
    return changes.route_collection(changes.decode(read_change_log(spark, folder), columns=["topic", "part", "seq", "collection"]))


@job
def cdc_classify_op(spark: SparkSession, folder: str) -> DataFrame:
    """image, patch, delete or unsupported for each message with a payload."""
    return changes.classify_op(read_change_log(spark, folder))


@job
def cdc_dead_letter(spark: SparkSession, folder: str) -> DataFrame:
    """Messages that cannot be applied, with the first failing reason."""
    return changes.dead_letter(read_change_log(spark, folder))


@job
def cdc_apply_insert(spark: SparkSession, folder: str) -> DataFrame:
    """First insert of every document."""
    return fold.apply_inserts(decoded_events(spark, folder, dedupe=False)).drop("part")


@job
def cdc_apply_update(spark: SparkSession, folder: str) -> DataFrame:
    """Inserted documents after their later updates."""
    return fold.apply_updates(decoded_events(spark, folder, dedupe=False))


@job
def cdc_apply_delete(spark: SparkSession, folder: str) -> DataFrame:
    """Documents present after inserts and deletes."""
    return fold.apply_deletes(decoded_events(spark, folder, dedupe=False))


@job
def cdc_current_state(spark: SparkSession, folder: str) -> DataFrame:
    """Current fields of every live document of every collection."""
    return fold.current_state(decoded_events(spark, folder, dedupe=False))


@job
def cdc_point_in_time_state(spark: SparkSession, folder: str, at: dt.datetime = POINT_IN_TIME) -> DataFrame:
    """Documents as they stood at ``at``, by source time."""
    events = decoded_events(spark, folder, dedupe=False).where(F.col("src_ts") < F.lit(at))
    return fold.current_state(events)


@job
def cdc_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of every document with the time it was valid, for audits and "as of" joins."""
    path = scratch_path(spark, "versions")
    overwrite_table(history.versions(decoded_events(spark, folder)), path)
    return history.with_ends(spark.read.parquet(path))


@job
def cdc_doc_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: writes, patches, deletes, first and last change, alive now."""
    return monitoring.doc_lifecycle(decoded_events(spark, folder))


@job
def cdc_event_stats_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Events and documents per day, collection and operation."""
    return monitoring.event_stats_daily(decoded_events(spark, folder))


@job
def cdc_capture_lag_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate capture-lag quantiles per collection."""
    return monitoring.capture_lag_quantiles(decoded_events(spark, folder))


@job
def cdc_late_events(spark: SparkSession, folder: str) -> DataFrame:
    """Messages more than an hour behind earlier messages of their partition."""
    return monitoring.late_events(read_change_log(spark, folder))


@job
def cdc_duplicate_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Messages delivered more than once."""
    return monitoring.duplicate_deliveries(read_change_log(spark, folder))


@job
def cdc_offset_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Missing offset ranges per topic partition."""
    return monitoring.offset_gaps(read_change_log(spark, folder))


@job
def cdc_hot_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents with the most change events."""
    return monitoring.hot_documents(decoded_events(spark, folder))


@job
def cdc_log_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """The log as a key-compacted topic keeps it."""
    return monitoring.log_compaction(read_change_log(spark, folder))


# Reference SQL (DuckDB) stating what some of these jobs return, used by the tests.
DUPLICATE_DELIVERIES_SQL = """
SELECT topic, "partition", "offset", count(*) AS n_copies
FROM change_log GROUP BY topic, "partition", "offset" HAVING count(*) > 1
"""

LOG_COMPACTION_SQL = """
SELECT topic, key, "partition", "offset", value FROM (
  SELECT *, row_number() OVER (PARTITION BY topic, key ORDER BY "offset" DESC, "partition" DESC) AS rn
  FROM (SELECT DISTINCT key, value, topic, "partition", "offset" FROM change_log) WHERE key IS NOT NULL)
WHERE rn = 1 AND value IS NOT NULL
"""

OFFSET_GAPS_SQL = """
WITH o AS (SELECT DISTINCT topic, "partition", "offset" FROM change_log),
n AS (SELECT *, lead("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS nxt FROM o)
SELECT topic, "partition", "offset" + 1 AS gap_start, nxt - 1 AS gap_end, nxt - "offset" - 1 AS n_missing
FROM n WHERE nxt - "offset" > 1
"""

LATE_EVENTS_SQL = """
WITH m AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM change_log),
h AS (SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high FROM m)
SELECT topic, "partition", "offset", "timestamp", (epoch_us(high) - epoch_us("timestamp")) // 1000 AS behind_ms
FROM h WHERE epoch_us(high) - epoch_us("timestamp") > 3600000000
"""
