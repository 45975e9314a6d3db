"""Bulk dumps of the document store: loading, unwrapping and reconciling with the log.

A dump file is one JSON object ``{"<collection>": [document, ...], ...}``.
Files are read whole (one row per file) and exploded into one row per
document; everything after that is per-row or keyed by document id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloader.functions import json_values as J
from starloader.operators import fold as FOLD

# Order key of a dump document: before every change event of the log.
SNAPSHOT_SEQ = -(2 ** 63)


def read_dump_files(spark, paths) -> DataFrame:
    """Dump files read whole as ``file_name, body`` (one row per file)."""
    return (spark.read.option("wholetext", "true").text(paths)
            .select(F.input_file_name().alias("file_name"), F.col("value").alias("body")))


def dump_collections(files: DataFrame) -> DataFrame:
    """``file_name, collection, items, reason``: one row per collection entry of each file.

    ``items`` is the array of document texts, null when the entry is not an
    array (``reason`` says why). Unparsable or non-object bodies give one row
    with a null collection and reason ``unparsable``.
    """
    files = files.dropDuplicates(["file_name"])
    ok = J.object_keys(F.col("body")).isNotNull()
    bad = files.where(~ok | F.col("body").isNull()).select(
        "file_name", F.lit(None).cast("string").alias("collection"),
        F.lit(None).cast("array<string>").alias("items"), F.lit("unparsable").alias("reason"))
    entries = files.where(ok).select("file_name", F.explode(J.text_fields(F.col("body"))).alias("collection", "arr"))
    texts, values = F.from_json("arr", "array<string>"), F.from_json("arr", "array<variant>")
    elements = F.transform(F.arrays_zip(values.alias("v"), texts.alias("t")), lambda x: F.coalesce(J.value_json(x["v"], x["t"]), F.lit("null")))
    arrays = entries.select("file_name", "collection", F.when(F.trim(F.col("arr")).startswith("["), elements).alias("items"))
    return bad.unionByName(arrays.select(
        "file_name", "collection", "items",
        F.when(F.col("items").isNull(), F.lit("not_an_array")).alias("reason")))


def snapshot_documents(files: DataFrame, keep_id: bool = False) -> tuple[DataFrame, DataFrame]:
    """Documents of the dumps and the rejected files or collections.

    Elements that are not objects are kept as they are, but left out with ``keep_id``, since
    they have none. Returns ``(docs, rejects)``: ``docs`` has ``file_name, collection,
    position, doc`` (``doc`` without ``_id`` unless ``keep_id``); ``rejects``
    has ``file_name, collection, reason``.
    """
    colls = dump_collections(files)
    rejects = colls.where(F.col("reason").isNotNull()).select("file_name", "collection", "reason")
    docs = colls.where(F.col("items").isNotNull()).select(
        "file_name", "collection", F.posexplode("items").alias("position", "doc"))
    whole = J.object_keys(F.col("doc")).isNotNull()
    docs = docs.where(whole) if keep_id else docs.withColumn("doc", F.when(whole, J.object_without(F.col("doc"), "_id")).otherwise(F.col("doc")))
    return docs.withColumn("position", F.col("position").cast("int")), rejects


def latest_dump_copies(docs: DataFrame) -> DataFrame:
    """One dump copy per ``(collection, doc_id)``: the greatest ``(file_name, position)`` wins."""
    with_id = docs.withColumn("doc_id", J.doc_id_of(F.col("doc"))).where(F.col("doc_id").isNotNull())
    best = with_id.groupBy("collection", "doc_id").agg(F.max(F.struct("file_name", "position", "doc")).alias("b"))
    return best.select("collection", "doc_id", F.col("b.doc").alias("doc"))


def as_images(dump_docs: DataFrame) -> DataFrame:
    """Dump documents as image events ordered before every logged change."""
    return dump_docs.select(
        "collection", "doc_id", F.lit(SNAPSHOT_SEQ).cast("bigint").alias("seq"), F.lit(0).alias("part"),
        F.lit("r").alias("op"), F.lit(None).cast("string").alias("before"), F.col("doc").alias("after"),
        F.lit(None).cast("string").alias("patch"), F.lit(None).cast("array<string>").alias("removed"),
        F.lit(None).cast("timestamp").alias("src_ts"), F.lit("image").alias("action"))


def snapshot_then_changes(dump_docs: DataFrame, decoded: DataFrame) -> DataFrame:
    """Current state when the dumps come first and the change log is applied on top."""
    cols = ["collection", "doc_id", "seq", "part", "op", "before", "after", "patch", "removed", "src_ts", "action"]
    events = as_images(latest_dump_copies(dump_docs)).unionByName(decoded.select(*cols))
    return FOLD.current_state(events)


def _comparable(value_json):
    unwrapped = J.unwrap_extended_json(value_json)
    s = J.json_string_value(unwrapped)
    ts = J.text_to_ntz(s)
    as_ms = J.json_quote(F.date_format(ts, "yyyy-MM-dd HH:mm:ss.SSS"))
    return F.when(ts.isNotNull(), as_ms).otherwise(J.canonical_json(unwrapped))


def reconcile(dump_docs: DataFrame, decoded: DataFrame) -> DataFrame:
    """Per collection: documents only in the dumps, only in the log, the same, or different.

    Fields are compared as parsed JSON after unwrapping extended JSON, a
    missing field equal to null and timestamp texts cut to milliseconds.
    """
    snap_docs = latest_dump_copies(dump_docs)
    snap = (snap_docs.select("collection", "doc_id", F.explode(J.variant_fields(F.col("doc"))).alias("field", "_v"),
                             J.text_fields(F.col("doc")).alias("_t"))
            .select("collection", "doc_id", "field", J.value_json(F.col("_v"), F.col("_t")[F.col("field")]).alias("s_val"))
            .where(F.col("field") != "_id"))
    alive = FOLD.alive_documents(decoded).select("collection", "doc_id")
    logged = FOLD.current_state(decoded).withColumnRenamed("value_json", "c_val")
    docs = (snap_docs.select("collection", "doc_id", F.lit(True).alias("in_snap"))
            .join(alive.withColumn("in_log", F.lit(True)), ["collection", "doc_id"], "full"))
    both = docs.where("in_snap AND in_log").select("collection", "doc_id")
    cmp = (
        snap.join(both, ["collection", "doc_id"], "left_semi")
        .join(logged.join(both, ["collection", "doc_id"], "left_semi"), ["collection", "doc_id", "field"], "full")
        .select("collection", "doc_id",
                (_comparable(F.coalesce("s_val", F.lit("null"))) != _comparable(F.coalesce("c_val", F.lit("null"))))
                .alias("differs"))
        .groupBy("collection", "doc_id").agg(F.bool_or("differs").alias("differs"))
    )
    per_doc = docs.join(cmp, ["collection", "doc_id"], "left").select(
        "collection",
        F.when(F.col("in_snap") & F.col("in_log").isNull(), "only_snapshot")
        .when(F.col("in_log") & F.col("in_snap").isNull(), "only_changes")
        .when(F.coalesce("differs", F.lit(False)), "different").otherwise("same").alias("state"))
    return per_doc.groupBy("collection").agg(
        F.count_if(F.col("state") == "only_snapshot").alias("only_snapshot"),
        F.count_if(F.col("state") == "only_changes").alias("only_changes"),
        F.count_if(F.col("state") == "same").alias("same"),
        F.count_if(F.col("state") == "different").alias("different"))
