"""Periodic runs against a plain search of every period, on texts made up for the tests."""

import hashlib
import random

from pyspark.sql import Row

from starloader.llm.periodic_runs import periodic_runs, run_digests


def plain_runs(words):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        at = period
        while at < len(words):
            end = at
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            start, length = at - period, end - at + period
            if length >= max(12, 2 * period):
                found.setdefault((start, length), period)
            at = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def texts():
    draw = random.Random(21)
    made = [None, "", " \t\n", "one", "a " * 11, "a " * 12, "A a " * 6, "a " * 700 + "b", ("a " * 50 + "b ") * 20]
    for letters in ("ab", "abc", "abcdefgh"):
        made += ["  ".join(draw.choices(letters, k=draw.randrange(300))) for _ in range(25)]
    for _ in range(40):
        base = [f"w{draw.randrange(60)}" for _ in range(draw.randrange(1, 130))]
        words = [f"w{draw.randrange(60)}" for _ in range(draw.randrange(20))] + (base * 9)[: draw.randrange(500)]
        made.append("\n".join([*words, "é", *base]))
    # A word that is the sum of two Fibonacci words has many runs that overlap.
    short, long = ["x"], ["x", "y"]
    while len(long) < 900:
        short, long = long, long + short
    return [*made, " ".join(long)]


def test_runs_equal_the_search_of_every_period(spark):
    made = texts()
    df = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(made)], "doc_id long, text string, runs string").repartition(3)
    got = {r.doc_id: r for r in periodic_runs(df).collect()}
    short = {r.doc_id: r for r in run_digests(periodic_runs(df)).collect()}
    assert len(got) == len(made)
    for i, text in enumerate(made):
        words = (text or "").split()
        want = plain_runs(words)
        assert [tuple(r) for r in got[i].runs] == want, i
        gone = {k for start, length, period in want for k in range(start + period, start + length)}
        collapsed = " ".join(w for k, w in enumerate(words) if k not in gone)
        assert got[i].collapsed == collapsed
        start, length, period = min(want, key=lambda r: (-r[1], r[0], r[2])) if want else (None, None, None)
        lines = "".join(f"{s},{n},{p}\n" for s, n, p in want)
        assert short[i] == Row(i, len(want), start, length, period, 1000 * length // period if want else None,
                               hashlib.sha256(lines.encode()).hexdigest(), hashlib.sha256(collapsed.encode()).hexdigest())
    assert sum(len(r.runs) > 1 for r in got.values()) > 15


def test_repeated_and_null_ids_and_an_empty_table(spark):
    df = spark.createDataFrame([(None, "b " * 20), (1, "b " * 20), (1, "b " * 20)], "doc_id long, text string")
    assert sorted((r.doc_id or 0, len(r.runs), r.collapsed) for r in periodic_runs(df).collect()) == [(0, 1, "b"), (1, 1, "b"), (1, 1, "b")]
    assert run_digests(periodic_runs(df.where("false"))).count() == 0
