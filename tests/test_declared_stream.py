"""The declared table that a stream keeps, and the constraints of a loaded star, on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

from starloader.operators import warehouse as W

DECLARED = {"order_id": "bigint", "required_date": "timestamp", "status": "string"}


def _message(offset, op, doc_id, after=None, patch=None):
    source = {"collection": "orders", "db": "shop", "ts_ms": 1_700_000_000_000 + offset, "snapshot": "false"}
    update = {"updatedFields": json.dumps(patch), "removedFields": None} if patch else None
    image = json.dumps({"_id": {"$oid": doc_id}} | after) if after else None
    payload = {"op": op, "before": None, "after": image, "updateDescription": update, "source": source, "ts_ms": source["ts_ms"]}
    key = json.dumps({"schema": None, "payload": {"id": json.dumps({"$oid": doc_id})}})
    return (key, json.dumps({"schema": {}, "payload": payload}), "cdc.retail.orders", 0, offset, dt.datetime(2024, 1, 1))


def test_constraints_report_each_broken_rule(spark):
    star = spark.createDataFrame([
        ("fact_table", "sk_client", "dimension_key", None), ("fact_table", "sk_order_time", "dimension_key", None),
        ("dim_client", "sk_client", "surrogate_key", None), ("dim_client", "city", "attribute", 4),
        ("dim_time", "sk_time", "surrogate_key", None), ("dim_office", "sk_office", "surrogate_key", None),
    ], "target string, column_name string, role string, max_length int")
    tables = {
        "fact_table": spark.createDataFrame([(1, 1), (7, 1), (7, 9), (None, 1)], "sk_client long, sk_order_time long"),
        "dim_client": spark.createDataFrame([(1, "Rome"), (1, "Paris"), (None, None)], "sk_client long, city string"),
        "dim_time": spark.createDataFrame([(1,)], "sk_time long"),
    }
    got = {tuple(r) for r in W.check_constraints(star, tables).collect()}
    assert got == {
        ("fact_table", "sk_client", "not_null", 1), ("fact_table", "sk_client", "foreign_key", 2), ("fact_table", "sk_order_time", "foreign_key", 1),
        ("dim_client", "sk_client", "not_null", 1), ("dim_client", "sk_client", "primary_key", 1), ("dim_client", "city", "length", 1),
    }
