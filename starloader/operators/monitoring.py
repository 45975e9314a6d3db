"""Monitoring the capture: event counts, lag, lateness, redelivery, gaps, hot keys.

Ordered questions over one topic partition (how far behind the earlier
messages is this one? where are offsets missing?) are answered without
putting a whole partition into one task. Offsets are cut into fixed-size
chunks; per-chunk summaries (one row per chunk) are combined with a running
window, and the per-message work then runs inside each chunk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloader.functions import json_values as J
from starloader.operators import fold as FOLD

PART_KEY = ["topic", "partition"]
CHUNK = 65_536


def event_stats_daily(decoded: DataFrame) -> DataFrame:
    """``day, collection, op, n_events, n_docs`` by UTC calendar day of the message timestamp."""
    day = F.to_date(J.instant_to_utc_ntz(F.col("ts")))
    return decoded.groupBy(day.alias("day"), "collection", "op").agg(
        F.count("*").alias("n_events"), F.count_distinct("doc_id").alias("n_docs"))


def capture_lag_quantiles(decoded: DataFrame, accuracy: int = 100_000) -> DataFrame:
    """Approximate p50/p90/p99 of ``timestamp - source ts_ms`` (ms) per collection.

    ``percentile_approx`` keeps a mergeable sketch per partition, so the
    answer needs no sort of the whole log; its rank error is ``1/accuracy``.
    """
    lag = (F.unix_micros("ts") - F.unix_micros("src_ts")) / 1000.0
    q = F.percentile_approx(lag, [0.5, 0.9, 0.99], accuracy)
    return (decoded.where(F.col("src_ts").isNotNull())
            .groupBy("collection").agg(F.count("*").alias("n_events"), q.alias("q"))
            .select("collection", "n_events", F.col("q")[0].cast("double").alias("p50"),
                    F.col("q")[1].cast("double").alias("p90"), F.col("q")[2].cast("double").alias("p99")))


def duplicate_deliveries(raw: DataFrame) -> DataFrame:
    """``topic, partition, offset, n_copies`` of every message delivered more than once."""
    return raw.groupBy(*PART_KEY, "offset").agg(F.count("*").alias("n_copies")).where("n_copies > 1")


def late_events(messages: DataFrame, threshold_ms: int = 3_600_000, chunk: int = CHUNK) -> DataFrame:
    """Messages whose timestamp is more than ``threshold_ms`` behind any earlier message of the partition.

    ``high`` (the greatest earlier timestamp) is a prefix maximum: per chunk of
    offsets the maximum is taken once, a running maximum over the chunks gives
    each chunk's carry-in, and a window inside the chunk finishes the job.
    """
    m = messages.select(*PART_KEY, "offset", "timestamp").dropDuplicates([*PART_KEY, "offset"]) \
        .withColumn("chunk", F.floor(F.col("offset") / chunk))
    per_chunk = m.groupBy(*PART_KEY, "chunk").agg(F.max("timestamp").alias("chunk_max"))
    carry = per_chunk.select(
        *PART_KEY, "chunk",
        F.max("chunk_max").over(Window.partitionBy(*PART_KEY).orderBy("chunk")
                                .rowsBetween(Window.unboundedPreceding, -1)).alias("carry"))
    inside = Window.partitionBy(*PART_KEY, "chunk").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    high = F.greatest(F.max("timestamp").over(inside), F.col("carry"))
    behind = (F.unix_micros(high) - F.unix_micros("timestamp"))
    return (
        m.join(carry, [*PART_KEY, "chunk"])
        .select(*PART_KEY, "offset", "timestamp", (behind / 1000).cast("bigint").alias("behind_ms"), behind.alias("_us"))
        .where(F.col("_us") > threshold_ms * 1000)
        .drop("_us")
    )


def offset_gaps(messages: DataFrame) -> DataFrame:
    """Maximal runs of missing offsets strictly inside each topic partition's offset range.

    A gap starts after a present offset whose successor is absent and ends
    before a present offset whose predecessor is absent. Starts and ends are
    found with anti joins; the k-th start pairs with the k-th end, so only the
    (few) gap boundaries are ever ordered, never the messages themselves.
    """
    offs = messages.select(*PART_KEY, "offset").distinct()
    nxt = offs.select(*PART_KEY, (F.col("offset") - 1).alias("offset"))
    prv = offs.select(*PART_KEY, (F.col("offset") + 1).alias("offset"))
    bounds = offs.groupBy(*PART_KEY).agg(F.min("offset").alias("lo"), F.max("offset").alias("hi"))
    starts = (offs.join(nxt, [*PART_KEY, "offset"], "left_anti").join(bounds, PART_KEY)
              .where(F.col("offset") < F.col("hi")).select(*PART_KEY, (F.col("offset") + 1).alias("gap_start")))
    ends = (offs.join(prv, [*PART_KEY, "offset"], "left_anti").join(bounds, PART_KEY)
            .where(F.col("offset") > F.col("lo")).select(*PART_KEY, (F.col("offset") - 1).alias("gap_end")))
    ks = starts.withColumn("k", F.row_number().over(Window.partitionBy(*PART_KEY).orderBy("gap_start")))
    ke = ends.withColumn("k", F.row_number().over(Window.partitionBy(*PART_KEY).orderBy("gap_end")))
    return ks.join(ke, [*PART_KEY, "k"]).select(
        *PART_KEY, "gap_start", "gap_end", (F.col("gap_end") - F.col("gap_start") + 1).alias("n_missing"))


def hot_documents(decoded: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` documents with the most events; ties by collection, then doc_id."""
    counts = decoded.groupBy(*FOLD.DOC_KEY).agg(F.count("*").alias("n_events"))
    total = decoded.count()
    top = counts.orderBy(F.desc("n_events"), "collection", "doc_id").limit(n)
    w = Window.orderBy(F.desc("n_events"), "collection", "doc_id")
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "collection", "doc_id", "n_events",
                      (F.col("n_events") / F.lit(max(total, 1))).alias("share"))


def doc_lifecycle(decoded: DataFrame) -> DataFrame:
    """Per document: events, images, patches and deletes, first/last source time and liveness."""
    stats = decoded.groupBy(*FOLD.DOC_KEY).agg(
        F.count("*").alias("n_events"),
        F.count_if(F.col("action") == "image").alias("n_images"),
        F.count_if(F.col("action") == "patch").alias("n_patches"),
        F.count_if(F.col("action") == "delete").alias("n_deletes"),
        F.min("src_ts").alias("first_change"), F.max("src_ts").alias("last_change"))
    bases = FOLD.base_events(decoded).select(*FOLD.DOC_KEY, "alive")
    return stats.join(bases, FOLD.DOC_KEY, "left").select(
        *FOLD.DOC_KEY, "n_events", "n_images", "n_patches", "n_deletes", "first_change", "last_change",
        F.coalesce("alive", F.lit(False)).alias("alive"))


def log_compaction(raw: DataFrame) -> DataFrame:
    """Latest message per ``(topic, key)`` (highest offset, then partition), tombstoned keys dropped."""
    latest = (raw.where(F.col("key").isNotNull())
              .groupBy("topic", "key")
              .agg(F.max(F.struct("offset", "partition", "value")).alias("m")))
    return latest.where(F.col("m.value").isNotNull()).select(
        "topic", "key", F.col("m.partition").alias("partition"), F.col("m.offset").alias("offset"),
        F.col("m.value").alias("value"))
