"""Decoding and folding of hand-written messages, including broken ones.

All messages, ids and documents here are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import json
import re

from starloader.operators import changes, fold
from starloader.sources.tables import read_change_log
from tests import reference_model as M

TS = dt.datetime(2023, 1, 1, tzinfo=dt.timezone.utc)


def _msg(op, coll="orders", after=None, before=None, patch=None, removed=None, ts_ms=1_600_000_000_000):
    payload = {"op": op, "before": before, "after": after,
               "updateDescription": None if patch is None and removed is None else
               {"updatedFields": patch, "removedFields": removed},
               "source": {"collection": coll, "ts_ms": ts_ms}, "ts_ms": ts_ms}
    if coll is None:
        payload["source"] = {"ts_ms": ts_ms}
    return json.dumps({"schema": None, "payload": payload})


def _key(doc_id_json):
    return json.dumps({"schema": None, "payload": {"id": doc_id_json}})


A = '{"_id": {"$oid": "a1"}, "status": "O", "n": 1, "school": {"name": "X", "city": "Y"}}'
ROWS = [
    (_key('{"$oid": "a1"}'), _msg("c", after=A), 0),
    (_key('{"$oid": "a1"}'), _msg("u", patch='{"status": null, "school.city": "Z", "school.zip": 5}'), 1),
    (_key('{"$oid": "a1"}'), _msg("u", patch='{"n": 2.0}', removed=["status"]), 2),
    (_key('{"$oid": "a1"}'), _msg("u", patch='{"n": 2.0}', removed=["status"]), 2),  # redelivered
    (_key('{"$oid": "b2"}'), _msg("u", patch='{"x": 1}'), 3),  # patch before any image
    (_key('{"$oid": "b2"}'), _msg("r", after='{"_id": {"$oid": "b2"}, "x": 0, "tags": [1, {"b": 1, "a": 2}]}'), 4),
    (_key('{"$oid": "c3"}'), _msg("c", after='{"_id": {"$oid": "c3"}, "v": "it\'s"}'), 5),
    (_key('{"$oid": "c3"}'), _msg("d"), 6),  # id only in the key
    (_key('{"$oid": "c3"}'), _msg("u", patch='{"v": "ghost"}'), 7),  # must not revive
    (_key('"plain"'), _msg("c", coll="productlines", after='{"_id": "plain", "big": 12345678901}'), 8),
    (None, None, 9),  # tombstone
    (None, '{"schema": null, "payload": {"op": "c"', 10),  # truncated
    (None, _msg("t", after='{"_id": {"$oid": "z"}}'), 11),
    (None, _msg("c", coll=None, after='{"_id": {"$oid": "z"}}'), 12),
    (None, _msg("u", patch='{"a": 1}'), 13),  # no id anywhere
    (_key('{"$oid": "q9"}'), _msg("c"), 14),  # no image
    (None, _msg("c", after='{"_id": 1, "broken": '), 15),  # unparsable document text
]


def _raw(spark):
    data = [(k, v, "cdc.retail.orders", 0, off, TS) for k, v, off in ROWS]
    return spark.createDataFrame(
        data, "key string, value string, topic string, partition int, offset bigint, timestamp timestamp")


def test_dead_letter_reasons(spark):
    got = {r.offset: r.reason for r in changes.dead_letter(_raw(spark)).collect()}
    assert got == {9: "tombstone", 10: "unparsable", 11: "unknown_op", 12: "no_collection", 13: "no_id",
                   14: "no_image", 15: "unparsable"}


def test_fold_matches_sequential_model(spark):
    raw = _raw(spark)
    got = {(r.collection, r.doc_id, r.field): json.loads(r.value_json)
           for r in fold.current_state(changes.decode(raw, dedupe=False)).collect()}
    rows = [dict(key=k, value=v, topic="cdc.retail.orders", partition=0, offset=o, timestamp=TS) for k, v, o in ROWS]
    want = M.field_rows(M.fold(M.decode_rows(rows)))
    assert got == want
    assert got[("orders", "a1", "school")] == {"name": "X", "city": "Z", "zip": 5}
    assert got[("orders", "a1", "status")] is None
    assert ("orders", "c3", "v") not in got
    assert got[("productlines", "plain", "big")] == 12345678901


def test_redelivery_changes_nothing(spark):
    raw = _raw(spark)
    once = sorted(tuple(r) for r in fold.current_state(changes.decode(raw)).collect())
    twice = sorted(tuple(r) for r in fold.current_state(changes.decode(raw.unionByName(raw), dedupe=False)).collect())
    assert once == twice


def test_a_payload_is_parsed_once_for_all_its_fields(spark, small_dir):
    plan = changes.parse_messages(read_change_log(spark, small_dir))._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall(r"from_json\(StructField\((?:op|before|after|updateDescription|source),", plan)) == 1
