"""Values that are easily lost: microseconds, wall-clock dates, unexpected fields of nested objects."""

from __future__ import annotations

import os
import tempfile
import time
from starloader.plans import warehouse_jobs
from starloader.sources.tables import read_table
from tests.helpers import multiset, spark_rows


def test_rows_that_differ_in_microseconds_are_distinct(spark, small_dir):
    folder = tempfile.mkdtemp(prefix="lake-")
    for name in ("offices", "employees", "clients", "products", "orders"):
        os.symlink(os.path.join(small_dir, f"lake_{name}.parquet"), os.path.join(folder, f"lake_{name}.parquet"))
    # Three payments made up for the test: two equal, one a microsecond later.
    spark.sql("""SELECT * FROM VALUES (1L, 'made-up', timestamp_ntz'2024-01-01 00:00:00.000001', 5D),
                 (1L, 'made-up', timestamp_ntz'2024-01-01 00:00:00.000001', 5D),
                 (1L, 'made-up', timestamp_ntz'2024-01-01 00:00:00.000002', 5D)
                 AS t(client_id, check_id, payment_date, amount)""").write.parquet(f"{folder}/lake_payments.parquet")
    row = warehouse_jobs.lake_duplicate_keys(spark, folder).where("table_name = 'lake_payments'").first()
    assert (row.n_rows, row.n_distinct_rows) == (3, 2)


def test_incremental_load_does_not_depend_on_the_drivers_time_zone(spark, small_dir, monkeypatch):
    plain = multiset(spark_rows(warehouse_jobs.dim_incremental_load(spark, small_dir)))
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        assert multiset(spark_rows(warehouse_jobs.dim_incremental_load(spark, small_dir))) == plain
    finally:
        monkeypatch.undo()
        time.tzset()


def test_orphans_are_counted_by_row_and_by_key(spark, small_dir):
    orders = [r.client_id for r in read_table(spark, small_dir, "lake_orders").select("client_id").collect() if r.client_id is not None]
    clients = {r.client_id for r in read_table(spark, small_dir, "lake_clients").select("client_id").collect()}
    row = warehouse_jobs.lake_orphan_keys(spark, small_dir).where("child_table = 'lake_orders'").first()
    lost = [c for c in orders if c not in clients]
    assert (row.n_child_rows, row.n_orphan_rows, row.n_orphan_keys) == (len(orders), len(lost), len(set(lost)))
