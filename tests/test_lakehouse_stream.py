"""The lakehouse that the stream keeps, on a few change messages made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

from starloader.operators import changes
from starloader.sources.tables import CHANGE_LOG_SCHEMA

EMPLOYEE, ORDER, LATE = "a" * 24, "b" * 24, "c" * 24


def message(offset, collection, op, oid, after=None, patch=None, removed=None):
    whole = None if after is None else json.dumps({"_id": {"$oid": oid}, **after})
    update = None if patch is None and removed is None else {"updatedFields": json.dumps(patch or {}), "removedFields": removed}
    payload = {"op": op, "before": None, "after": whole, "updateDescription": update, "source": {"collection": collection, "ts_ms": 1}, "ts_ms": 1}
    key = json.dumps({"payload": {"id": json.dumps({"$oid": oid})}})
    return key, json.dumps({"schema": None, "payload": payload}), f"cdc.retail.{collection}", 0, offset, dt.datetime(2022, 1, 1)


BATCHES = [
    [message(1, "employees", "c", EMPLOYEE, {"name": "Ann", "age": 40, "school": {"name": "North", "city": "Bonn"}}),
     message(2, "orders", "c", ORDER, {"total": 3, "when": "2022-01-02 03:04:05"}),
     ("k", "{broken", "cdc.retail.orders", 0, 3, dt.datetime(2022, 1, 1))],
    [message(4, "employees", "u", EMPLOYEE, patch={"school.place": {"street": "Main 1"}, "age": 41, "tags": [1, "x"]})],
    [message(5, "orders", "u", ORDER, patch={"total": 2.5}),
     message(6, "wishlists", "c", LATE, {"note": "new", "1st": True})],
    [message(7, "orders", "d", ORDER), message(8, "employees", "u", EMPLOYEE, patch={"age": "old"}, removed=["name"])],
]


def test_a_copy_of_a_rejected_message_is_one_dead_letter(spark):
    events, dead = changes.split_messages(spark.createDataFrame([BATCHES[0][2]] * 2, CHANGE_LOG_SCHEMA), dedupe=False)
    assert [r.offset for r in dead.collect()] == [3] and events.isEmpty()
