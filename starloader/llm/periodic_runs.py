"""Stretches of a text that repeat with a period, found online along diagonals.

The words of a text are read in order. Every earlier occurrence of a word, at some lag,
lengthens the match on the diagonal of that lag, or begins one. A diagonal that does not
match any more ends, and if it was long enough it is a run.

A run of period q holds at least ``max(LEAST / 2, q)`` matches in a row. So for longer
lags the search steps in longer words: blocks that are half as long as the lags they
are compared at. Each step of a level then has less than four lags a word, whatever the
text, and all levels together take time in proportion to n log n.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloader.llm import arrays

#: Shorter stretches are no runs.
LEAST = 12
#: Words in a block of the first level, which covers lags of 1 to ``LEAST`` - 1.
BLOCK = LEAST // 4


def _joined(keys: np.ndarray, step: int, others: np.ndarray | None = None) -> np.ndarray:
    """The key at each place joined with the one ``step`` words later (of ``others``, if given)."""
    later = keys if others is None else others
    out = (keys ^ (keys >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    out[: len(keys) - step] += later[step:]
    out = (out ^ (out >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93)
    return out ^ (out >> np.uint64(32))


def _occurrences(keys: np.ndarray, block: int, low: int, high: int, begins: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every ``block``-th place, in order, the lags in [low, high) at which the same block stands earlier in its text."""
    own = np.flatnonzero(ends - begins >= 2 * low)
    order = own[np.argsort(keys[own], kind="stable")]
    # Places sorted by block and then by place, as one number.
    group = np.zeros(len(keys), np.int64)
    group[order] = np.cumsum(np.concatenate(([0], keys[order][1:] != keys[order][:-1]))) * len(keys)
    ranked = group[order] + order
    places = own[own % block == 0]
    places = places[(places + block <= ends[places]) & (places - low >= begins[places])]
    first = np.searchsorted(ranked, group[places] + np.maximum(places - high + 1, begins[places]))
    found = np.searchsorted(ranked, group[places] + places - low, side="right") - first
    return np.repeat(places, found), np.repeat(places, found) - arrays.ragged_take(order, first, found)


def _diagonals(places: np.ndarray, lags: np.ndarray, block: int) -> Iterator[tuple[int, int, int]]:
    """Lag, first and last end of every stretch of matching blocks, as it ends."""
    active: dict[int, int] = {}
    edges = np.flatnonzero(np.concatenate(([True], places[1:] != places[:-1], [True]))) if len(places) else np.zeros(1, np.int64)
    before, lags = -1, lags.tolist()
    for place, a, b in zip(places[edges[:-1]].tolist(), edges[:-1].tolist(), edges[1:].tolist()):
        if before + block != place:
            yield from ((lag, begin, before + block) for lag, begin in active.items())
            active = {}
        longer = {lag: active.pop(lag, place) for lag in lags[a:b]}
        yield from ((lag, begin, place) for lag, begin in active.items())
        active, before = longer, place
    yield from ((lag, begin, before + block) for lag, begin in active.items())


def find_runs(words: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A row [text, start, length, period] for every run, in that order, in texts given by the keys of their words.

    ``starts`` are the offsets of the texts in ``words``, with the number of words last. A
    run has ``LEAST`` words or more and holds its period twice.
    """
    sizes = np.diff(starts)
    text = np.repeat(np.arange(len(sizes)), sizes)
    begins, ends = starts[:-1][text], starts[1:][text]
    levels, block, low, high, found = [(1, words), (1, words)], BLOCK, 1, LEAST, []
    keys = words
    for k in range(1, BLOCK):
        keys = _joined(keys, k, words)
    while len(sizes) and 2 * low <= sizes.max():
        places, lags = _occurrences(keys, block, low, high, begins, ends)
        rows = np.array(list(_diagonals(places, lags, block)), np.int64).reshape(-1, 3)
        lag, first, last = rows.T
        # The ends of a match lie within the blocks beside it.
        floor, ceiling = begins[first] + lag, ends[first]
        for size, own in reversed(levels):
            fits = first - size >= floor
            at = np.where(fits, first - size, lag)
            first = first - size * (fits & (own[at] == own[at - lag]))
            fits = last + size <= ceiling
            at = np.where(fits, last, lag)
            last = last + size * (fits & (own[at] == own[at - lag]))
        length = last - first + lag
        kept = length >= np.maximum(LEAST, 2 * lag)
        found.append(np.stack((text[first], first - lag - begins[first], length, lag), 1)[kept])
        levels.append((block, keys))
        keys = _joined(keys, block)
        block, low, high = 2 * block, high, 2 * high
    runs = np.concatenate(found) if found else np.empty((0, 4), np.int64)
    runs = runs[np.lexsort((runs[:, 3], -runs[:, 2], runs[:, 1], runs[:, 0]))]
    # A stretch also repeats with the multiples of its period; only the smallest counts.
    same = np.concatenate(([False], (runs[1:, :3] == runs[:-1, :3]).all(1))) if len(runs) else np.empty(0, bool)
    runs = runs[~same]
    return runs[np.lexsort((runs[:, 3], runs[:, 1], runs[:, 0]))]


def without_runs(text: bytes, runs: np.ndarray) -> str:
    """The words of ``text`` joined by one blank, without those that only repeat the first period of a run."""
    words = text.split()
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, runs[:, 1] + runs[:, 3], 1)
    np.add.at(change, runs[:, 1] + runs[:, 2], -1)
    return b" ".join(compress(words, np.cumsum(change) == 0)).decode()


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``runs`` and ``collapsed`` of every row.

    ``runs`` lists start, length and period, in words, of every stretch of ``LEAST`` words or
    more that repeats with a period of at most half its length, in the order of start and
    period. Words are what ASCII blanks separate; their case counts. ``collapsed`` is the text
    with one period left of each run and one blank between words. A null text counts as empty:
    it has no runs and collapses to an empty text. Rows are taken one by one, so repeated or
    null ids change nothing.
    """

    @F.pandas_udf("runs array<struct<start long, length long, period long>>, collapsed string")
    def find(texts: pd.Series) -> pd.DataFrame:
        data, runs, collapsed = [t.encode() for t in texts.fillna("")], [], []
        for a, b in arrays.slices(data):
            words, starts = arrays.word_keys(data[a:b])
            found = find_runs(words, starts)
            edges = np.searchsorted(found[:, 0], np.arange(b - a + 1))
            for text, first, last in zip(data[a:b], edges[:-1].tolist(), edges[1:].tolist()):
                own = found[first:last]
                runs.append([dict(zip(("start", "length", "period"), r)) for r in own[:, 1:].tolist()])
                collapsed.append(without_runs(text, own) if len(own) else b" ".join(text.split()).decode())
        return pd.DataFrame({"runs": pd.Series(runs, dtype=object), "collapsed": pd.Series(collapsed, dtype=object)})

    return docs.select(F.col(id_col).alias("doc_id"), find(F.col(text_col)).alias("found")).select("doc_id", "found.*")


def run_digests(found: DataFrame) -> DataFrame:
    """The result of ``periodic_runs`` in short: the number of runs, the longest one, and digests of all runs and of the collapsed text.

    Of runs of one length, the first counts, then the one with the smaller period. Without runs
    its columns are null.
    """
    best = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    rows = found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), best.alias("best"), F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
    start, period = -F.col("best.start"), -F.col("best.period")
    exponent = F.floor(1000 * F.col("best.length") / period).cast("long")
    return rows.select("doc_id", "n_runs", start.alias("start"), F.col("best.length").alias("length"), period.alias("period"), exponent.alias("exponent_milli"), "runs_sha256", "collapsed_sha256")
