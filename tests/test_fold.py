"""The change fold against a sequential Python model over the whole change log."""

from __future__ import annotations

import json

import pytest

from starloader.operators import changes, fold
from starloader.sources.tables import read_change_log
from tests import reference_model as M


def _parsed(text):
    return json.loads(text)


@pytest.fixture(scope="module")
def raw_rows(spark, sf_dir):
    return [r.asDict() for r in read_change_log(spark, sf_dir).collect()]


def test_decode_matches_model(spark, sf_dir, raw_rows):
    got = changes.decode(read_change_log(spark, sf_dir)).select("collection", "doc_id", "seq", "part", "op").collect()
    want = M.decode_rows(raw_rows)
    assert sorted(tuple(r) for r in got) == sorted((e["collection"], e["doc_id"], e["seq"], e["part"], e["op"]) for e in want)


def test_current_state_matches_model(spark, sf_dir, raw_rows):
    events = changes.decode(read_change_log(spark, sf_dir), dedupe=False)
    got = {(r.collection, r.doc_id, r.field): _parsed(r.value_json) for r in fold.current_state(events).collect()}
    want = M.field_rows(M.fold(M.decode_rows(raw_rows)))
    assert set(got) == set(want)
    diff = [k for k in want if want[k] != got[k]]
    assert not diff, diff[:5]


def test_images_are_taken_apart_only_once(spark, small_dir):
    state = fold.current_state(changes.decode(read_change_log(spark, small_dir), dedupe=False))
    scans = [line for line in state._jdf.queryExecution().sparkPlan().toString().split("\n") if "FileScan" in line]
    assert scans and not any("after#" in line for line in scans)


def test_fields_are_folded_without_joins(spark, small_dir):
    state = fold.current_state(changes.decode(read_change_log(spark, small_dir), dedupe=False))
    assert "Join" not in state._jdf.queryExecution().sparkPlan().toString()


def test_point_in_time_matches_model(spark, sf_dir, raw_rows):
    from starloader.plans.change_jobs import POINT_IN_TIME, cdc_point_in_time_state

    got = {(r.collection, r.doc_id, r.field): _parsed(r.value_json)
           for r in cdc_point_in_time_state(spark, sf_dir).collect()}
    cut = POINT_IN_TIME.timestamp() * 1000
    events = [e for e in M.decode_rows(raw_rows) if e["src_ts"] is not None and e["src_ts"] < cut]
    assert got == M.field_rows(M.fold(events))


def test_snapshot_then_changes_matches_model(spark, sf_dir, raw_rows):
    from starloader.plans.snapshot_jobs import snapshot_then_changes
    from starloader.sources.tables import read_table

    files = {r.file_name: r.body for r in read_table(spark, sf_dir, "snapshot_files").collect()}
    best = {}
    for name, body in files.items():
        try:
            dump = json.loads(body)
        except ValueError:
            continue
        if not isinstance(dump, dict):
            continue
        for coll, items in dump.items():
            if not isinstance(items, list):
                continue
            for pos, doc in enumerate(items):
                if not isinstance(doc, dict) or doc.get("_id") is None:
                    continue
                key = (coll, M._id_text(doc["_id"]))
                if key not in best or (name, pos) > best[key][0]:
                    best[key] = ((name, pos), doc)
    images = [dict(collection=c, doc_id=d, seq=-(2 ** 63), part=0, op="r", before=None,
                   after=json.dumps(doc), patch=None, removed=None, src_ts=None)
              for (c, d), (_, doc) in best.items()]
    want = M.field_rows(M.fold(images + M.decode_rows(raw_rows)))
    got = {(r.collection, r.doc_id, r.field): _parsed(r.value_json)
           for r in snapshot_then_changes(spark, sf_dir).collect()}
    assert set(got) == set(want)
    assert [k for k in want if want[k] != got[k]] == []
