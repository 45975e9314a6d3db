"""Repeated passages that are no whole paragraphs: inside longer lines, or broken over short ones.

A text is read as one sequence of words, whatever its lines. Of every 16 neighbouring
runs of 15 words, the one with the smallest hash is a sample, so two copies of 30 words
always share a sample. Around shared samples all runs are compared. This gives the exact
ends of every copied passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloader.llm import arrays
from starloader.llm.paragraph_dedup import line_words, paragraph_classes, texts_by_id
from starloader.llm.storage import stored

#: Words of a run: fewer in common are no passage.
RUN = 15
#: Of so many runs in a row, one is a sample. ``_sliding`` needs a power of two.
WINDOW = 16
#: So many changed words between copied ones belong to the passage.
HOLE = 3
_NONE = np.uint64((1 << 64) - 1)


def _sliding(best: np.ufunc, values: np.ndarray) -> np.ndarray:
    """The best of each ``WINDOW`` neighbouring values."""
    step = 1
    while step < WINDOW:
        values = best(values[:-step], values[step:])
        step *= 2
    return values


class Runs:
    """The runs of words of a batch of texts: key, text, line in it and number of the first word. Runs that touch a cut line have no key."""

    def __init__(self, texts: list[str], cut: list[np.ndarray] | None = None):
        words, line, lines = line_words(texts)
        self.text = np.searchsorted(lines, line, side="right") - 1
        self.place = line - lines[self.text]
        self.first = np.searchsorted(self.text, np.arange(len(texts)))
        self.word = np.arange(len(words)) - self.first[self.text]
        size = max(len(words) - RUN + 1, 0)
        keys = np.zeros(size, np.uint64)
        for k in range(RUN):
            keys = (keys ^ words[k : k + size]) * np.uint64(0xD6E8FEB86659FD93)
            keys ^= keys >> np.uint64(32)
        keys[self.text[:size] != self.text[len(words) - size :]] = _NONE
        if cut is not None:
            gone = np.isin(line, np.concatenate([own + start for own, start in zip(cut, lines)]))
            before = np.concatenate(([0], np.cumsum(gone)))
            keys[before[RUN:] > before[: max(len(before) - RUN, 0)]] = _NONE
        self.keys = np.concatenate((keys, np.full(len(words) - size, _NONE)))
        # Room between the texts, so that no window reaches from one into another.
        self.at = np.arange(len(words)) + WINDOW * (self.text + 1)
        self.room = len(words) + WINDOW * (len(texts) + 2)

    def samples(self) -> np.ndarray:
        spread = np.full(self.room, _NONE)
        spread[self.at] = self.keys
        least = _sliding(np.maximum, _sliding(np.minimum, spread))
        return np.flatnonzero((self.keys == least[self.at - (WINDOW - 1)]) & (self.keys != _NONE))

    def near(self, samples: list[np.ndarray]) -> np.ndarray:
        """The runs less than ``WINDOW`` words from one of the samples, given by word number for each text."""
        marked = np.zeros(self.room, bool)
        marked[self.at[np.concatenate([own + start for own, start in zip(samples, self.first)])]] = True
        close = _sliding(np.logical_or, marked)
        begin = self.at - (WINDOW - 1)
        return np.flatnonzero((close[begin] | close[self.at]) & (self.keys != _NONE))


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every occurrence of a repeated paragraph, and of every other passage that is repeated in what these leave.

    Adds to the columns of ``repeated_paragraphs`` the number of the first ``word`` in the text,
    from 0, and the number of ``words``; both are null for whole paragraphs. ``place`` is the line
    where a passage begins. A passage of 30 equal words is always found, one of 15 to 29 often.
    ``repeated_paragraphs`` says which rows are left out.
    """
    rows = texts_by_id(docs, id_col, text_col)
    paragraphs = stored(paragraph_classes(rows), "repeated-paragraphs")

    def sample(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            texts, ids = frame["text"].tolist(), frame["doc_id"].to_numpy()
            for a, b in arrays.slices(texts):
                runs = Runs(texts[a:b])
                own = runs.samples()
                yield pd.DataFrame({"doc_id": ids[a:b][runs.text[own]], "word": runs.word[own], "run": runs.keys[own].view(np.int64)})

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            texts, ids = frame["text"].tolist(), frame["doc_id"].to_numpy()
            for a, b in arrays.slices(texts):
                cut = [np.empty(0, np.int64) if x is None else np.asarray(x, np.int64) for x in frame["cut"].iloc[a:b]]
                runs = Runs(texts[a:b], cut)
                own = runs.near([np.asarray(x, np.int64) for x in frame["samples"].iloc[a:b]])
                yield pd.DataFrame({"doc_id": ids[a:b][runs.text[own]], "word": runs.word[own], "place": runs.place[own], "run": runs.keys[own].view(np.int64)})

    samples = stored(rows.mapInPandas(sample, "doc_id long, word int, run long"), "passage-samples")
    shared = samples.join(_repeated(samples).select("run"), "run").groupBy("doc_id").agg(F.collect_set("word").alias("samples"))
    cut = paragraphs.where("removed").groupBy("doc_id").agg(F.collect_set("place").alias("cut"))
    source = stored(shared.join(cut, "doc_id", "left"), "passage-sources")
    runs = stored(rows.join(source, "doc_id").mapInPandas(read, "doc_id long, word int, place int, run long"), "passage-runs")
    # First occurrences that follow each other word by word are one class.
    order = F.row_number().over(Window.partitionBy("first.doc_id").orderBy("first.word"))
    classes = _repeated(runs).select("run", "first", F.xxhash64("first.doc_id", F.col("first.word") - order).alias("class_id"))
    removed = (F.struct("doc_id", "word") != F.col("first")).alias("removed")
    members = runs.join(stored(classes, "passage-classes"), "run").select("doc_id", "word", "place", "class_id", F.col("first.doc_id").alias("first_doc_id"), removed)
    # Runs that follow each other in a text and are of one class are one passage.
    along = Window.partitionBy("doc_id", "class_id", "first_doc_id", "removed").orderBy("word")
    begins = F.coalesce(F.col("word") - F.lag("word").over(along) > RUN + HOLE, F.lit(True))
    part = members.withColumn("begins", begins.cast("int")).withColumn("part", F.sum("begins").over(along))
    ends = F.min("place").alias("place"), F.min("word").alias("word"), (F.max("word") - F.min("word") + RUN).alias("words")
    found = part.groupBy("doc_id", "class_id", "first_doc_id", "removed", "part").agg(*ends).drop("part")
    return paragraphs.unionByName(found, allowMissingColumns=True)


def _repeated(runs: DataFrame) -> DataFrame:
    """Each ``run`` that occurs at several places, and the ``first`` of them."""
    at = F.struct("doc_id", "word")
    return stored(runs.groupBy("run").agg(F.min(at).alias("first"), F.max(at).alias("last")).where("first < last").drop("last"), "repeated-runs")
