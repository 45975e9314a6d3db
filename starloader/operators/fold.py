"""Folding change events into the current state of every document.

Per ``(collection, doc_id)`` events are ordered by ``(seq, part)`` (offset,
then partition). An *image* (``c``, ``r``, or ``u`` with a document) replaces
the document, a *patch* (``u`` without) sets single fields, a *delete* removes
the document. The result keeps the last image or delete; after a delete, or
with no image at all, the document is gone and later patches never revive it.

The fold never loops over a document's events:

1. every event becomes *writes*: an image or a delete writes the whole document
   and stays one row, a patch writes single fields;
2. ``max`` of the order key keeps the last write of every document and of every
   field;
3. documents are then brought together once. Writes older than the last image or
   delete are dropped, and only that image is taken apart into fields.

The ``max`` combines partially on the map side, so a document that receives a
large share of all events (a hot stock counter) is reduced before the shuffle
instead of landing whole in one task. Duplicated messages produce identical
writes, which ``max`` absorbs, so redelivery changes nothing.

Patches may address a nested field with a dotted name (``school.city``).
Those writes are kept per path and applied to the field's last whole value
by a small Arrow-batched helper, only for the fields that have them.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloader.functions import json_values as J
from starloader.operators.changes import written

DOC_KEY = ["collection", "doc_id"]
FIELD_KEY = ["collection", "doc_id", "field"]
WRITE_COLUMNS = [*FIELD_KEY, "sub", "seq", "part", "pos", "value_json"]
# Positions of removedFields entries come after the updatedFields of the same patch.


#: Positions of the writes that replace a whole document, before any field's; a delete wins over an image of the same order key.
DELETED, REPLACED = -1, -2


def event_writes(events: DataFrame) -> DataFrame:
    """What the events write: ``collection, doc_id, field, sub, seq, part, pos, value_json``.

    An image or a delete has a null ``field``; ``value_json`` is then the whole document, or
    null for a delete. A patch has a row for every field it names; ``sub`` is the dotted
    remainder of a nested path (null for a whole field). ``_id`` is never written.
    """
    keep, nothing = ["collection", "doc_id", "seq", "part"], F.lit(None).cast("string")
    is_delete = F.col("action") == "delete"
    whole = events.where(F.col("action").isin("image", "delete")).select(
        *keep, F.when(is_delete, DELETED).otherwise(REPLACED).alias("pos"), nothing.alias("field"), nothing.alias("sub"),
        F.when(~is_delete, F.col("after")).alias("value_json"))
    patch_events = events.where(F.col("action") == "patch")
    updated = (
        patch_events
        .select(*keep, J.text_fields(F.col("patch")).alias("_raw"),
                F.posexplode(J.variant_fields(F.col("patch"))).alias("pos", "_name", "_v"))
        .select(*keep, "pos", "_name",
                J.value_json(F.col("_v"), F.col("_raw")[F.col("_name")]).alias("value_json"))
    )
    removed = (
        patch_events.select(*keep, F.coalesce(F.size(J.text_fields(F.col("patch"))), F.lit(0)).alias("_set"),
                            F.posexplode("removed").alias("pos", "_name"))
        .select(*keep, (F.col("pos") + F.greatest("_set", F.lit(0))).alias("pos"), "_name",
                F.lit("null").alias("value_json"))
    )
    patches = updated.unionByName(removed).select(
        *keep, "pos",
        F.substring_index("_name", ".", 1).alias("field"),
        F.when(F.col("_name").contains("."),
               F.expr("substring(_name, instr(_name, '.') + 1)")).alias("sub"),
        "value_json",
    ).where(F.col("field") != "_id")
    return whole.unionByName(patches).select(*WRITE_COLUMNS)


def base_events(events: DataFrame) -> DataFrame:
    """The last image or delete of every document: ``collection, doc_id, base_seq, base_part, alive``."""
    last = (
        events.where(F.col("action").isin("image", "delete"))
        .groupBy(*DOC_KEY)
        .agg(F.max(F.struct("seq", "part", (F.col("action") == "delete").alias("is_delete"))).alias("b"))
    )
    return last.select(*DOC_KEY, F.col("b.seq").alias("base_seq"), F.col("b.part").alias("base_part"),
                       (~F.col("b.is_delete")).alias("alive"))


def alive_documents(events: DataFrame) -> DataFrame:
    """``collection, doc_id, base_seq, base_part`` of every document that exists after the fold."""
    return base_events(events).where("alive").drop("alive")


def _merge_paths(base: str | None, subs, values) -> str:
    obj = None
    if base is not None:
        try:
            obj = json.loads(base)
        except ValueError:
            obj = None
    if not isinstance(obj, dict):
        obj = {}
    for path, value in zip(subs, values):
        parts = path.split(".")
        cur = obj
        for name in parts[:-1]:
            nxt = cur.get(name)
            if not isinstance(nxt, dict):
                nxt = {}
                cur[name] = nxt
            cur = nxt
        cur[parts[-1]] = json.loads(value)
    return json.dumps(obj, ensure_ascii=False, separators=(",", ":"))


@F.pandas_udf(T.StringType())
def merge_nested_writes(base: pd.Series, subs: pd.Series, values: pd.Series, first_subs: pd.Series) -> pd.Series:
    """Apply dotted writes to a field's whole value.

    ``first_subs`` lists the one-level names in the order they were first
    written, so new keys appear after the existing ones in that order;
    ``subs``/``values`` are applied in the order of their last write.
    """
    out = []
    for b, s, v, firsts in zip(base, subs, values, first_subs):
        if s is None:
            out.append(b)
            continue
        seed = b
        if firsts is not None and len(firsts):
            try:
                obj = json.loads(b) if b is not None else None
            except ValueError:
                obj = None
            if not isinstance(obj, dict):
                obj = {}
            for name in firsts:
                obj.setdefault(name, None)
            seed = json.dumps(obj, ensure_ascii=False, separators=(",", ":"))
        out.append(_merge_paths(seed, list(s), list(v)))
    return pd.Series(out, dtype="object")


def fold_fields(events: DataFrame) -> DataFrame:
    """Current value of every top-level field of every live document.

    Columns: ``collection, doc_id, field, value_json, w_seq, w_part, w_pos``
    (the order key of the field's last whole write; null when the field only
    exists through nested writes).
    """
    return fold_writes(written(last_writes(event_writes(events)), "field-writes"))


def last_writes(writes: DataFrame, bucket: Column | None = None) -> DataFrame:
    """The field writes that can still matter, whatever events arrive later or earlier ones late.

    These are the last whole write of each field and the nested writes after it, as far as they
    are not older than the document's last image or delete. ``alive`` tells whether the document
    exists, ``patched`` whether nested writes follow the field's whole one. With ``bucket``, a
    function of the document, rows are dealt out by it and have it as a column.
    """
    nested = F.when(F.col("sub").isNotNull(), F.struct("seq", "part", "pos")).alias("_nested")
    last = F.max(F.struct("seq", "part", "pos", "value_json")).alias("w")
    rows = writes.groupBy(*FIELD_KEY, "sub", nested).agg(last).select(*FIELD_KEY, "sub", "w.*")
    doc_key = DOC_KEY
    if bucket is not None:
        rows, doc_key = rows.withColumn("bucket", bucket).repartition("bucket"), ["bucket", *DOC_KEY]
    whole = F.when(F.col("field").isNull(), F.struct("seq", "part", "pos"))
    rows = rows.withColumn("_base", F.max(whole).over(Window.partitionBy(*doc_key)))
    start = F.struct(F.col("_base.seq").alias("seq"), F.col("_base.part").alias("part"), F.lit(DELETED).alias("pos"))
    rows = rows.where(F.col("field").isNull() | F.col("_base").isNull() | (F.struct("seq", "part", "pos") > start))
    image, inside = F.when(F.col("field").isNull(), F.col("value_json")), F.col("_name").isNotNull()
    rows = (rows.select("*", J.text_fields(image).alias("_raw"), F.posexplode_outer(J.variant_fields(image)).alias("_pos", "_name", "_v"))
            .select(*doc_key, F.coalesce("field", "_name").alias("field"), "sub", "seq", "part", F.when(inside, F.col("_pos")).otherwise(F.col("pos")).alias("pos"),
                    F.when(inside, J.value_json(F.col("_v"), F.col("_raw")[F.col("_name")])).otherwise(F.col("value_json")).alias("value_json"),
                    F.coalesce(F.col("_base.pos") == REPLACED, F.lit(False)).alias("alive"))
            .where(F.col("field") != "_id"))
    newest = Window.partitionBy(*doc_key, "field").orderBy(*[F.desc(c) for c in ("seq", "part", "pos", "value_json")])
    newer = F.count_if(F.col("sub").isNull()).over(newest.rowsBetween(Window.unboundedPreceding, -1))
    return (rows.withColumns({"_newer": newer, "patched": F.col("sub").isNotNull() | (F.row_number().over(newest) > 1)})
            .where(F.coalesce("_newer", F.lit(0)) == 0).drop("_newer"))


def fold_writes(writes: DataFrame) -> DataFrame:
    """``fold_fields`` from the rows of ``last_writes``, which should be stored: they are read twice.

    Only fields with nested writes are shuffled and go through Python; all others pass by it.
    """
    live, key = writes.where("alive"), [c for c in ("bucket", *FIELD_KEY) if c in writes.columns]
    plain = live.where("not patched").select(*key, "value_json", *[F.col(c).alias(f"w_{c}") for c in ("seq", "part", "pos")])
    is_nested = F.col("sub").isNotNull()
    nested = (
        live.where("patched").groupBy(*key, "sub")
        .agg(F.max(F.struct("seq", "part", "pos", "value_json")).alias("last"), F.min(F.struct("seq", "part", "pos")).alias("first"))
        .groupBy(*key)
        .agg(F.max(F.when(~is_nested, F.col("last"))).alias("w"),
             F.sort_array(F.collect_list(F.when(is_nested, F.struct(
                 F.col("last.seq"), F.col("last.part"), F.col("last.pos"), F.col("sub"), F.col("last.value_json").alias("v"))))).alias("by_last"),
             F.sort_array(F.collect_list(F.when(is_nested, F.struct("first", "sub")))).alias("by_first"))
    )
    first_level = F.filter(F.transform("by_first", lambda x: x["sub"]), lambda s: ~s.contains("."))
    merged = merge_nested_writes(
        F.col("w.value_json"),
        F.transform("by_last", lambda x: x["sub"]),
        F.transform("by_last", lambda x: x["v"]),
        first_level,
    )
    return plain.unionByName(nested.select(*key, merged.alias("value_json"), *[F.col(f"w.{c}").alias(f"w_{c}") for c in ("seq", "part", "pos")]))


def merge_bases(bases: DataFrame) -> DataFrame:
    """The last of several ``base_events`` of each document."""
    last = F.max(F.struct("base_seq", "base_part", "alive")).alias("b")
    return bases.groupBy(*DOC_KEY).agg(last).select(*DOC_KEY, "b.*")


def base_writes(bases: DataFrame) -> DataFrame:
    """Stored ``base_events`` as ``event_writes`` of documents whose fields are stored on their own."""
    nothing = F.lit(None).cast("string")
    return bases.select(*DOC_KEY, nothing.alias("field"), nothing.alias("sub"), F.col("base_seq").alias("seq"), F.col("base_part").alias("part"),
                        F.when(F.col("alive"), REPLACED).otherwise(DELETED).alias("pos"), nothing.alias("value_json"))


def current_state(events: DataFrame) -> DataFrame:
    """``collection, doc_id, field, value_json`` of every live document (``_id`` excluded)."""
    return fold_fields(events).select(*FIELD_KEY, "value_json")


def json_object(pairs: Column) -> Column:
    """JSON object text from an array of ``struct(field, value_json)`` in the given order."""
    body = F.array_join(
        F.transform(pairs, lambda p: F.concat(J.json_quote(p["field"]), F.lit(":"), p["value_json"])), ",")
    return F.concat(F.lit("{"), body, F.lit("}"))


def documents(fields: DataFrame, alive: DataFrame) -> DataFrame:
    """Whole documents: ``collection, doc_id, doc`` (JSON text without ``_id``) for every live document."""
    per_doc = fields.groupBy(*DOC_KEY).agg(
        F.sort_array(F.collect_list(F.struct("w_seq", "w_part", "w_pos", "field", "value_json"))).alias("pairs"))
    return (
        alive.select(*DOC_KEY).join(per_doc, DOC_KEY, "left")
        .select(*DOC_KEY, F.coalesce(json_object(F.col("pairs")), F.lit("{}")).alias("doc"))
    )


# --- the apply operators, one operation kind at a time -------------------------------

def _order_key() -> Column:
    return F.struct("seq", "part")


def apply_inserts(events: DataFrame) -> DataFrame:
    """The first ``c``/``r`` event of every document: later inserts are ignored, not merged.

    Columns: ``collection, doc_id, offset, after`` (plus ``part``).
    """
    first = (
        events.where(F.col("op").isin("c", "r"))
        .groupBy(*DOC_KEY)
        .agg(F.min(F.struct("seq", "part", "after")).alias("f"))
    )
    return first.select(*DOC_KEY, F.col("f.seq").alias("offset"), F.col("f.part").alias("part"),
                        F.col("f.after").alias("after"))


def apply_deletes(events: DataFrame) -> DataFrame:
    """Documents that exist after their inserts and deletes (patches and full images ignored)."""
    last = (
        events.where(F.col("op").isin("c", "r", "d"))
        .groupBy(*DOC_KEY)
        .agg(F.max(F.struct("seq", "part", (F.col("op") != "d").alias("exists"))).alias("l"))
    )
    return last.where("l.exists").select(*DOC_KEY)


def apply_updates(events: DataFrame) -> DataFrame:
    """Inserted documents with their later updates applied (deletes and re-inserts ignored).

    Full images replace the document, patches set their fields; updates to
    documents never inserted change nothing. Output as ``current_state``.
    """
    inserted = apply_inserts(events).select(*DOC_KEY, F.col("offset").alias("i_seq"), F.col("part").alias("i_part"))
    updates = (
        events.where(F.col("op") == "u")
        .join(inserted, DOC_KEY)
        .where(F.struct("seq", "part") > F.struct(F.col("i_seq").alias("seq"), F.col("i_part").alias("part")))
        .drop("i_seq", "i_part")
    )
    first_images = (
        events.where(F.col("op").isin("c", "r"))
        .join(inserted, DOC_KEY)
        .where((F.col("seq") == F.col("i_seq")) & (F.col("part") == F.col("i_part")))
        .drop("i_seq", "i_part")
        .withColumn("action", F.lit("image"))
    )
    return current_state(first_images.unionByName(updates))
