"""The version history against one document state after another in plain Python."""

from __future__ import annotations

import json

import pytest

from starloader.operators import changes, history
from starloader.plans.change_jobs import cdc_version_history
from starloader.sources.tables import read_change_log
from tests import reference_model as M


def plain_versions(events):
    """``{(collection, doc_id): [(offset, source time, document or None), ...]}``, folding each event alone."""
    out, by_doc = {}, {}
    for e in sorted(events, key=lambda e: (e["seq"], e["part"])):
        by_doc.setdefault((e["collection"], e["doc_id"]), []).append(e)
    for key, own in by_doc.items():
        doc = None
        for e in own:
            image = e["op"] != "d" and e["after"] is not None
            if doc is None and not image:
                continue
            before = [] if doc is None else [e | {"op": "c", "after": json.dumps(doc), "seq": -1}]
            doc = M.fold([*before, e]).get(key)
            out.setdefault(key, []).append((e["seq"], e["src_ts"], doc))
    return out


def grouped(rows):
    out = {}
    for r in sorted(rows, key=lambda r: r.version):
        own = out.setdefault((r.collection, r.doc_id), [])
        own.append((r.offset, r.valid_from and round(r.valid_from.timestamp() * 1000), r.doc and json.loads(r.doc)))
        assert r.version == len(own) and r.deleted == (r.doc is None)
    return out


@pytest.mark.parametrize("chunk_offsets", [40, 1 << 16])
def test_versions_equal_the_plain_fold(spark, small_dir, chunk_offsets):
    log = read_change_log(spark, small_dir)
    want = plain_versions(M.decode_rows([r.asDict() for r in log.collect()]))
    assert grouped(history.versions(changes.decode(log), chunk_offsets).collect()) == want


def test_patches_deletes_and_missing_times_across_chunks(spark):
    steps = [
        ("patch", None, '{"a": 1}', None), ("image", '{"_id": 1, "a": {"b": 1}}', None, None), ("patch", None, '{"a.b": 2, "_id": 9}', None),
        ("patch", None, '{"a.c.d": 3}', None), ("patch", None, '{"a.c": 4, "e": 5}', ["a.b"]), ("delete", None, None, None),
        ("delete", None, None, None), ("patch", None, '{"a": 7}', None), ("image", '{"_id": 1}', None, None), ("patch", None, None, None),
    ]
    rows = [("c", "1", k, 0, *step, None) for k, step in enumerate(steps)]
    schema = "collection string, doc_id string, seq long, part int, action string, after string, patch string, removed array<string>, src_ts timestamp"
    for size in (1, 2, 3, 100):
        got = grouped(history.versions(spark.createDataFrame(rows, schema), size).collect())["c", "1"]
        assert got == [
            (1, None, {"_id": 1, "a": {"b": 1}}), (2, None, {"_id": 1, "a": {"b": 2}}), (3, None, {"_id": 1, "a": {"b": 2, "c": {"d": 3}}}),
            (4, None, {"_id": 1, "a": {"b": None, "c": 4}, "e": 5}), (5, None, None), (8, None, {"_id": 1}), (9, None, {"_id": 1}),
        ]
    assert history.versions(spark.createDataFrame([], schema)).count() == 0


def test_each_version_ends_when_the_next_begins(spark, small_dir):
    rows = {(r.collection, r.doc_id, r.version): r for r in cdc_version_history(spark, small_dir).collect()}
    assert rows
    for (collection, doc_id, version), row in rows.items():
        following = rows.get((collection, doc_id, version + 1))
        assert row.valid_to == (following.valid_from if following else None)
