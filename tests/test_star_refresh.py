"""Refreshing a star, auditing a load and building a star from changes, against plainer versions of the same."""

from __future__ import annotations

import math
import tempfile
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from starloader.plans import refresh_jobs, warehouse_jobs
from starloader.sources.tables import read_change_log, read_lake
from tests.helpers import multiset, spark_rows
from tests.reference_model import decode_rows, fold


def test_a_refresh_equals_a_load_and_repeats_nothing(spark, small_dir):
    out, lake = tempfile.mkdtemp(prefix="refresh-"), read_lake(spark, small_dir)
    early = warehouse_jobs.lake_before(lake, warehouse_jobs.INCREMENT_CUTOFF)
    assert refresh_jobs.refresh_star(spark, small_dir, out, early)
    first = multiset(spark_rows(refresh_jobs.fact_table(spark, out)))
    months = refresh_jobs.refresh_star(spark, small_dir, out, lake)
    second = multiset(spark_rows(refresh_jobs.fact_table(spark, out)))
    assert months and min(months) >= 2023 * 12 + 1 and not first - second
    plain = spark_rows(warehouse_jobs.fact_load(spark, small_dir))
    assert Counter(r[1:] for r in second.elements()) == Counter(r[1:] for r in multiset(plain).elements())
    clients = {r.sk_client: r.client_id for r in spark.read.parquet(f"{out}/dim_client").collect()}
    smallest = defaultdict(lambda: math.inf)
    for sk, client in clients.items():
        smallest[client] = min(smallest[client], sk)
    assert all(smallest[clients[r[0]]] == r[0] for r in second)
    days = spark_rows(spark.read.parquet(f"{out}/dim_time").select("sk_time", "date"))
    assert sorted(days) == sorted(spark_rows(warehouse_jobs.dim_calendar(spark, small_dir).select("sk_time", "date")))
    # A run without news writes no facts and no dimension rows.
    sizes = {t: spark.read.parquet(f"{out}/{t}").count() for t in ("dim_client", "dim_product", "dim_time")}
    assert refresh_jobs.refresh_star(spark, small_dir, out, lake) == []
    assert sizes == {t: spark.read.parquet(f"{out}/{t}").count() for t in sizes}
    assert multiset(spark_rows(refresh_jobs.fact_table(spark, out))) == second
    # Lines that are taken back disappear.
    refresh_jobs.refresh_star(spark, small_dir, out, early)
    assert multiset(spark_rows(refresh_jobs.fact_table(spark, out))) == first


def test_audit_equals_a_walk_over_all_combinations(spark, sf_dir):
    lake = {name: table.collect() for name, table in read_lake(spark, sf_dir).items()}

    def by(name, key):
        found = defaultdict(list)
        for row in lake[name]:
            if row[key] is not None:
                found[row[key]].append(row)
        return found

    orders, clients, employees, offices, products = by("orders", "order_id"), by("clients", "client_id"), by("employees", "employee_id"), by("offices", "office_id"), by("products", "product_id")

    def outcomes(line):
        for o in orders.get(line.order_id, [None]):
            for c in clients.get(o.client_id, [None]) if o else [None]:
                for e in employees.get(c.sales_rep_employee_id, [None]) if c else [None]:
                    for f in offices.get(e.office_id, [None]) if e else [None]:
                        tests = (o, c, e, f, products.get(line.product_id), o and o.order_date)
                        yield next((k for k, passed in enumerate(tests) if not passed), 6)

    want = defaultdict(lambda: [0, 0, None])
    for line in lake["orderdetails"]:
        found = list(outcomes(line))
        own = want[("no_order", "no_client", "no_sales_rep", "no_office", "no_product", "no_date", "loaded")[max(found)]]
        own[0] += 1
        own[1] += found.count(6)
        if line.price_one is not None and line.quantity is not None:
            own[2] = (own[2] or 0) + line.price_one * line.quantity
    got = {r.outcome: [r.n_lines, r.n_fact_rows, r.amount] for r in refresh_jobs.star_load_audit(spark, sf_dir).collect()}
    assert {k: (v[0], v[1], round(v[2] or 0, 2)) for k, v in got.items()} == {k: (v[0], v[1], round(v[2] or 0, 2)) for k, v in want.items()}
    assert len(got) >= 5 and got["loaded"][1] == warehouse_jobs.fact_load(spark, sf_dir).count()


def test_star_from_changes_equals_the_extract_over_its_tables(spark, small_dir):
    lake = refresh_jobs.lake_from_changes(spark, small_dir, tempfile.mkdtemp(prefix="lake-"))
    state = fold(decode_rows(read_change_log(spark, small_dir).collect()))
    assert {name: table.count() for name, table in lake.items()} == {name: sum(c == name for c, _ in state) for name in lake}
    extract = warehouse_jobs.StarLoad(spark, small_dir, lake).extract().where("order_date is not null").join(lake["products"].select("product_id").distinct(), "product_id", "left_semi")
    want = extract.select("client_id", "product_id", "employee_id", F.col("office_id").cast("string"), "order_date", "price_one", "quantity")
    got = multiset(spark_rows(refresh_jobs.star_from_changes(spark, small_dir)))
    assert got == multiset(spark_rows(want)) and got
