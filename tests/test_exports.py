"""Exported mapping documents, and dump elements that are no documents; the dumps are made up for the tests."""

from __future__ import annotations

import json

from starloader.plans import matching_jobs, snapshot_jobs


def test_exported_documents_hold_the_mapping(spark, small_dir):
    documents = {r.catalog: json.loads(r.mapping) for r in matching_jobs.match_mapping_export(spark, small_dir).collect()}
    rows = matching_jobs.match_star_mapping(spark, small_dir).collect()
    want = {}
    for r in sorted(rows, key=lambda r: (r.catalog, r.target, r.position)):
        own = want.setdefault(r.catalog, {"fact_matching": {"match_table": []}, "dimension_table": {d: [] for d in ("dim_client", "dim_employee", "dim_office", "dim_product")}})
        if r.role == "fact":
            own["fact_matching"]["fact_table"] = r.name
        elif r.role == "measure":
            own["fact_matching"]["match_table"].append(r.name)
        else:
            own["dimension_table"][r.target].append(r.name)
    assert documents == want and documents


def test_dumps_keep_every_element(spark, tmp_path):
    items = [{"_id": 1, "a": {"$date": 5}, "n": 1.50}, "text", "12", 12, None, True, [1, {"_id": 2}], {}, {"_id": 1}]
    bodies = [("one", json.dumps({"": items, "b c": [{"x": "é"}], "no": {"y": 1}})), ("two", "{broken"), ("three", "{}")]
    spark.createDataFrame([*bodies, bodies[0]], "file_name string, body string").write.parquet(f"{tmp_path}/snapshot_files.parquet")
    got = {(r.file_name, r.collection, r.position): json.loads(r.doc) for r in snapshot_jobs.json_snapshot_load(spark, str(tmp_path)).collect()}
    want = {("one", "", k): {n: v for n, v in x.items() if n != "_id"} if isinstance(x, dict) else x for k, x in enumerate(items)}
    assert got == want | {("one", "b c", 0): {"x": "é"}}
    rejects = snapshot_jobs.json_snapshot_rejects(spark, str(tmp_path)).collect()
    assert {(r.file_name, r.collection, r.reason) for r in rejects} == {("one", "no", "not_an_array"), ("two", None, "unparsable")}
