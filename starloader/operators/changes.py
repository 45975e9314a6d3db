"""Change-message decoding: envelope, payload, operation, document id, dead letters.

A message is a row ``(key, value, topic, partition, offset, timestamp)``. Its
``value`` is a JSON envelope ``{"schema": ..., "payload": {...}}``; the payload
holds ``op``, ``before``/``after`` (document JSON *as text*), an
``updateDescription`` for patches and a ``source`` block naming the collection.

Everything here is a per-row projection (no shuffle), except the removal of
redelivered messages, which groups on ``(topic, partition, offset)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloader.session import scratch_path
from starloader.functions import json_values as J

ENVELOPE = "struct<schema:string,payload:string>"
PAYLOAD = (
    "struct<op:string,before:string,after:string,"
    "updateDescription:struct<updatedFields:string,removedFields:array<string>>,"
    "source:struct<collection:string,ts_ms:bigint>,ts_ms:bigint>"
)
KNOWN_OPS = ("c", "r", "u", "d")
MESSAGE_ID = ["topic", "partition", "offset"]

# Reasons a message cannot be applied, in the order they are tested.
REASONS = ("tombstone", "unparsable", "unknown_op", "no_collection", "no_id", "no_image")


def distinct_messages(raw: DataFrame) -> DataFrame:
    """One row per ``(topic, partition, offset)``: a redelivered message counts once."""
    return raw.dropDuplicates(MESSAGE_ID)


def _blank_to_null(c: Column) -> Column:
    return F.when(F.trim(c) != "", c)


def unwrap_envelope(raw: DataFrame) -> DataFrame:
    """``payload`` of each message as JSON text; null for tombstones and bad envelopes.

    The embedded ``before``/``after``/``updatedFields`` texts stay strings.
    """
    env = F.from_json("value", ENVELOPE)
    payload = env["payload"]
    return raw.select(*MESSAGE_ID, F.when(J.object_keys(payload).isNotNull(), payload).alias("payload"))


def parse_messages(raw: DataFrame) -> DataFrame:
    """Parse every message into typed change columns, with validity flags.

    Output columns: the message columns, ``payload_ok``, ``op``, ``before``,
    ``after``, ``patch``, ``removed``, ``collection``, ``doc_id``, ``src_ts``
    and ``texts_ok`` (embedded texts valid JSON). No row is dropped.
    """
    payload = F.from_json("value", ENVELOPE)["payload"]
    p = F.col("_p")
    key_id = F.get_json_object("key", "$.payload.id")
    key_variant = F.try_parse_json(key_id)
    df = raw.select(
        "key", "value", *MESSAGE_ID, "timestamp",
        F.when(J.object_keys(payload).isNotNull(), payload).alias("payload"),
        key_id.alias("key_id"), key_variant.alias("key_variant"),
    )
    # A column of its own, so that the payload is parsed once and not once for each field.
    df = df.withColumn("_p", F.from_json("payload", PAYLOAD)).select(
        *df.columns,
        p["op"].alias("op"),
        _blank_to_null(p["before"]).alias("before"),
        _blank_to_null(p["after"]).alias("after"),
        _blank_to_null(p["updateDescription"]["updatedFields"]).alias("patch"),
        p["updateDescription"]["removedFields"].alias("removed"),
        p["source"]["collection"].alias("collection"),
        F.timestamp_millis(p["source"]["ts_ms"]).alias("src_ts"),
    )
    texts_ok = (
        (F.col("before").isNull() | J.is_json(F.col("before")))
        & (F.col("after").isNull() | J.is_json(F.col("after")))
        & (F.col("patch").isNull() | J.is_json(F.col("patch")))
    )
    doc_id = F.coalesce(
        J.doc_id_of(F.col("after")),
        J.doc_id_of(F.col("before")),
        J.id_text(F.col("key_variant")),
        F.col("key_id"),
    )
    return df.select(
        "*",
        F.col("payload").isNotNull().alias("payload_ok"),
        texts_ok.alias("texts_ok"),
        doc_id.alias("doc_id"),
    ).drop("key_variant")


def reject_reason(parsed: DataFrame) -> Column:
    """The first reason (see ``REASONS``) a parsed message cannot be applied, else null."""
    return (
        F.when(F.col("value").isNull(), "tombstone")
        .when(~F.col("payload_ok") | ~F.col("texts_ok"), "unparsable")
        .when(F.col("op").isNull() | ~F.col("op").isin(*KNOWN_OPS), "unknown_op")
        .when(F.col("collection").isNull() | (F.col("collection") == ""), "no_collection")
        .when(F.col("doc_id").isNull(), "no_id")
        .when(F.col("op").isin("c", "r") & F.col("after").isNull(), "no_image")
    )


def written(df: DataFrame, name: str = "parsed") -> DataFrame:
    """Write computed columns once to the shared folder as Parquet and read them back.

    Filters on parse results would otherwise be pushed below the parse and
    evaluate the JSON expressions again per condition; the written table is
    also what the fold and the profiles read several times.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def dead_letter(raw: DataFrame, dedupe: bool = True) -> DataFrame:
    """Messages that cannot be applied, with the first reason that holds.

    ``key`` and ``value`` are kept unchanged so the message can be replayed.
    """
    src = distinct_messages(raw) if dedupe else raw
    parsed = parse_messages(src)
    flagged = parsed.select(*MESSAGE_ID, reject_reason(parsed).alias("reason"), "key", "value")
    return _rejected(written(_without_good_messages(flagged)))


def _without_good_messages(flagged: DataFrame) -> DataFrame:
    """``key`` and ``value`` only where there is a reason to keep them."""
    return flagged.withColumns({c: F.when(F.col("reason").isNotNull(), F.col(c)) for c in ("key", "value")})


def _rejected(flagged: DataFrame) -> DataFrame:
    return flagged.where(F.col("reason").isNotNull()).select(*MESSAGE_ID, "reason", "key", "value")


def action_of(op: Column, after: Column) -> Column:
    """image (c, r, or u with a document), patch (u without), delete (d), else unsupported."""
    return (
        F.when(op.isin("c", "r"), "image")
        .when((op == "u") & after.isNotNull(), "image")
        .when(op == "u", "patch")
        .when(op == "d", "delete")
        .otherwise("unsupported")
    )


def _decoded(parsed: DataFrame) -> list[Column]:
    return [
        F.col("topic"), F.col("collection"), F.col("doc_id"), F.col("offset").alias("seq"), F.col("partition").alias("part"),
        F.col("op"), F.col("before"), F.col("after"), F.col("patch"), F.col("removed"), F.col("timestamp").alias("ts"), F.col("src_ts"),
        action_of(F.col("op"), F.col("after")).alias("action"), reject_reason(parsed).alias("reason"),
    ]


def split_messages(raw: DataFrame, dedupe: bool = True) -> tuple[DataFrame, DataFrame]:
    """The results of ``decode`` and ``dead_letter`` for the same messages, which are parsed once.

    With ``dedupe=False`` redelivered copies stay among the events, as in ``decode``; a rejected
    message has one row all the same.
    """
    parsed = parse_messages(distinct_messages(raw) if dedupe else raw)
    flagged = written(_without_good_messages(parsed.select(*_decoded(parsed), "key", "value", "partition", "offset")))
    events, dead = flagged.where(F.col("reason").isNull()).drop("reason", "key", "value", "partition", "offset"), _rejected(flagged)
    return events, dead if dedupe else dead.dropDuplicates(MESSAGE_ID)


def decode(raw: DataFrame, dedupe: bool = True, columns: list[str] | None = None) -> DataFrame:
    """Usable change events: one row per message that ``dead_letter`` does not reject.

    Columns: ``topic, collection, doc_id, seq, part, op, before, after, patch,
    removed, ts, src_ts`` plus ``action``. ``seq`` is the offset and ``part`` the
    partition; together they order one document's events.

    ``dedupe=False`` skips the removal of redelivered copies; the fold and the
    other idempotent aggregations give the same answer either way and save a
    shuffle of the whole log. ``columns`` names the columns that are needed, if not all.
    """
    src = distinct_messages(raw) if dedupe else raw
    parsed = parse_messages(src)
    flagged = parsed.select(*_decoded(parsed))
    if columns is not None:
        flagged = flagged.select(*columns, "reason")
    return written(flagged).where(F.col("reason").isNull()).drop("reason")


def route_collection(decoded: DataFrame) -> DataFrame:
    """Each usable event with the collection (table) named by its source block."""
    return decoded.select("topic", F.col("part").alias("partition"), F.col("seq").alias("offset"), "collection")


def classify_op(raw: DataFrame) -> DataFrame:
    """Action of every message whose envelope parses with a payload object."""
    parsed = parse_messages(distinct_messages(raw))
    flagged = written(parsed.select(*MESSAGE_ID, "op", action_of(F.col("op"), F.col("after")).alias("action"),
                                     "payload_ok"))
    return flagged.where("payload_ok").drop("payload_ok")
