"""Warehouse laws: dense repeatable keys, the ISO calendar, and accepted plus rejected facts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from starloader.operators import warehouse as W
from starloader.plans.warehouse_jobs import StarLoad


def test_surrogate_keys_dense_and_independent_of_partitioning(spark):
    rows = spark.range(0, 5000).select((F.col("id") % 997).alias("k"), (F.col("id") * 7 % 13).alias("v")).distinct()
    a = W.surrogate_keys(rows.repartition(7), ["k", "v"], "sk")
    b = W.surrogate_keys(rows.repartition(3, "v"), ["k", "v"], "sk")
    got_a = sorted((r.k, r.v, r.sk) for r in a.collect())
    got_b = sorted((r.k, r.v, r.sk) for r in b.collect())
    assert got_a == got_b
    assert [sk for _, _, sk in sorted(got_a, key=lambda t: (t[0], t[1]))] == list(range(1, len(got_a) + 1))


def test_calendar_iso_weeks_and_leap_days(spark):
    dates = spark.createDataFrame([(dt.date(2020, 6, 1),), (dt.date(2021, 3, 1),), (None,)], "d date")
    cal = {r.date: r for r in W.calendar(spark, dates).collect()}
    assert len(cal) == 366 + 365
    jan1 = cal[dt.date(2021, 1, 1)]
    assert (jan1.year, jan1.week_of_year, jan1.day_of_week, jan1.day_name) == (2021, 53, 4, "Friday")
    assert cal[dt.date(2020, 2, 29)].sk_time == 60
    assert cal[dt.date(2020, 1, 1)].sk_time == 1 and cal[dt.date(2020, 1, 1)].week_of_year_text == "01"


def test_accepted_plus_rejected_equals_extract(spark, sf_dir):
    load = StarLoad(spark, sf_dir)
    looked = load.looked_up()
    accepted, rejected = W.validate_keys(looked)
    assert accepted.count() + rejected.count() == load.extract().count()
    assert rejected.where(F.size("missing") == 0).count() == 0


def test_wide_rows_are_distinct_without_comparing_the_combinations(spark):
    main = spark.createDataFrame([(1, "a"), (1, "a"), (1, None), (2, "b"), (None, "c")], "id long, name string")
    paid = spark.createDataFrame([(1, 5.0), (1, 5.0), (1, None), (None, 7.0)], "id long, amount double")
    orders = spark.createDataFrame([(1, "x"), (1, "y"), (1, "y"), (2, None)], "id long, status string")
    wide = W.denormalize(main, [(paid, [("id", "id")]), (orders, [("id", "id")])])
    want = [(1, name, amount, status) for name in ("a", None) for amount in (5.0, None) for status in ("x", "y")]
    assert sorted(map(repr, map(tuple, wide.collect()))) == sorted(map(repr, [*want, (2, "b", None, None), (None, "c", None, None)]))
    assert not wide._jdf.queryExecution().optimizedPlan().toString().startswith("Aggregate")
    as_text = spark.createDataFrame([("1", 5.0), ("01", 5.0)], "id string, amount double")
    assert W.denormalize(main.where("name = 'a'"), [(as_text, [("id", "id")])]).count() == 1
