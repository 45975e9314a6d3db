"""Repeated passages: near-duplicate paragraphs across documents, by an exact join of shingle sets.

Paragraphs (lines) are similar if their sets of five-word shingles have a high enough
Jaccard similarity. ``shingle_join`` finds all links between different paragraphs and
groups them into classes. The first occurrence of a class stays, the others can be removed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloader.llm import arrays
from starloader.llm.shingle_join import similar_documents
from starloader.llm.storage import stored

SHINGLE = 5
WORD = re.compile(r"[^ \t-\r]+")


def line_words(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of the words of all texts, the line of each word, and the first line of each text; the number of lines comes last."""
    data = np.frombuffer("\n".join(texts).lower().encode(), np.uint8)
    blank = np.concatenate(([True], (data == 32) | ((data >= 9) & (data <= 13)), [True]))
    edges = np.flatnonzero(blank[1:] != blank[:-1])
    begins, ends = edges[::2], edges[1::2]
    line = np.searchsorted(np.flatnonzero(data == 10), begins)
    return arrays.piece_keys(data, begins, ends), line, np.concatenate(([0], np.cumsum([t.count("\n") + 1 for t in texts], dtype=np.int64)))


class Paragraphs:
    """The paragraphs of at least ``least`` words of a batch of texts, as arrays."""

    def __init__(self, texts: list[str], least: int):
        self.words, line, lines = line_words(texts)
        first = np.flatnonzero(np.concatenate(([True], line[1:] != line[:-1]))) if len(line) else np.empty(0, np.int64)
        last = np.append(first[1:], len(line))[: len(first)]
        keep = last - first >= max(least, SHINGLE)
        self.first, self.last = first[keep], last[keep]
        self.text = np.searchsorted(lines, line[self.first], side="right") - 1
        self.place = line[self.first] - lines[self.text]
        self.key = arrays.piece_keys(self.words, self.first, self.last).view(np.int64)


def _batches(frames: Iterator[pd.DataFrame], least: int) -> Iterator[tuple[np.ndarray, list[str], Paragraphs]]:
    for frame in frames:
        texts, ids = frame["text"].tolist(), frame["doc_id"].to_numpy()
        for a, b in arrays.slices(texts):
            yield ids[a:b], texts[a:b], Paragraphs(texts[a:b], least)


def texts_by_id(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``text`` of the rows that have both, without ids that stand for several different texts."""
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).where("doc_id is not null and text is not null")
    key = F.xxhash64("text")
    several = rows.groupBy("doc_id").agg(F.min(key).alias("low"), F.max(key).alias("high")).where("low < high").select("doc_id")
    return rows.join(stored(several, "ambiguous-ids"), "doc_id", "left_anti")


def repeated_paragraphs(docs: DataFrame, similarity: float = 0.8, least_words: int = 15, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every occurrence of a paragraph that occurs again elsewhere, itself or nearly so.

    Columns: ``doc_id``; ``place``, the number of the line in the text, from 0; ``class_id``;
    ``first_doc_id``, the smallest document with the class; ``removed``, false for the first
    occurrence only. Paragraphs of fewer than ``least_words`` words are too short to count as
    passages. ``similarity`` counts in whole hundredths. Case and white space do not matter.
    Rows whose id or text is null are left out, and so are ids with several different texts,
    where a place would be ambiguous. Rows that repeat an id with the same text count once.
    """
    return paragraph_classes(texts_by_id(docs, id_col, text_col), similarity, least_words)


def paragraph_classes(rows: DataFrame, similarity: float = 0.8, least_words: int = 15) -> DataFrame:
    """``repeated_paragraphs`` of rows from ``texts_by_id``."""

    def sign(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for ids, _, found in _batches(frames, least_words):
            yield pd.DataFrame({"doc_id": ids[found.text], "place": found.place, "paragraph": found.key})

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for _, texts, found in _batches(frames, least_words):
            lines = [text.lower().split("\n") for text in texts]
            _, own = np.unique(found.key, return_index=True)
            yield pd.DataFrame({"paragraph": found.key[own], "line": pd.Series([lines[t][p] for t, p in zip(found.text[own], found.place[own])], dtype=object)})

    places = stored(rows.mapInPandas(sign, "doc_id long, place int, paragraph long").distinct(), "paragraphs")
    lines = stored(rows.mapInPandas(read, "paragraph long, line string").dropDuplicates(["paragraph"]), "different-paragraphs")
    found = similar_documents(lines, round(100 * similarity), SHINGLE, "paragraph", "line")
    classes = found.select(F.col("doc_id").alias("paragraph"), "component_id")
    classed = stored(places.join(classes, "paragraph"), "paragraph-classes")
    first = F.min(F.struct("doc_id", "place")).alias("first")
    # A class is named by one of its paragraphs.
    name = F.min(F.struct(F.xxhash64("paragraph"), "paragraph"))["paragraph"].alias("class_id")
    repeated = stored(classed.groupBy("component_id").agg(F.count("*").alias("times"), first, name).where("times > 1").drop("times"), "repeated-classes")
    removed = F.struct("doc_id", "place") != F.col("first")
    return classed.join(repeated, "component_id").select("doc_id", "place", "class_id", F.col("first.doc_id").alias("first_doc_id"), removed.alias("removed"))


def _without(text: str, lines: set[int], cut: list, kept: list) -> str:
    """``text`` without the given lines and ranges of words; words of kept ranges stay."""
    gone = {k for r in cut for k in range(r["word"], r["word"] + r["words"])}
    gone.difference_update(k for r in kept for k in range(r["word"], r["word"] + r["words"]))
    out, number = [], 0
    for place, line in enumerate(text.split("\n")):
        words = [m.span() for m in WORD.finditer(line)]
        left = [k for k in range(len(words)) if number + k not in gone]
        number += len(words)
        if place in lines or (words and not left):
            continue
        if len(left) < len(words):
            begins = [k for k, before in zip(left, [-2, *left]) if k != before + 1]
            ends = [k for k, after in zip(left, [*left[1:], -1]) if after != k + 1]
            line = " ".join(line[words[a][0] : words[b][1]] for a, b in zip(begins, ends))
        out.append(line)
    return "\n".join(out)


def without_repeats(docs: DataFrame, repeated: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with the removed paragraphs and passages cut out of their texts; documents of which nothing is left are dropped.

    ``repeated`` comes from ``repeated_paragraphs`` or ``passages.repeated_passages``. Words that
    belong to the first occurrence of one passage stay, also where a removed one overlaps it.
    """
    if "word" not in repeated.columns:
        repeated = repeated.withColumns({"word": F.lit(None).cast("int"), "words": F.lit(None).cast("int")})
    span, inside = F.struct("word", "words"), F.col("word").isNotNull()
    lists = {"lines": (F.col("removed") & ~inside, F.col("place")), "cut": (F.col("removed") & inside, span), "kept": (~F.col("removed") & inside, span)}
    found = repeated.groupBy(F.col("doc_id").alias("_cut_id")).agg(F.struct(*[F.collect_set(F.when(*x)).alias(name) for name, x in lists.items()]).alias("_cut"))
    found = found.where("size(_cut.lines) + size(_cut.cut) > 0")
    joined = docs.join(stored(found, "cut-paragraphs"), F.col(id_col) == F.col("_cut_id"), "left")

    @F.pandas_udf("string")
    def shortened(texts: pd.Series, cuts: pd.DataFrame) -> pd.Series:
        parts = zip(texts, cuts["lines"], cuts["cut"], cuts["kept"])
        return pd.Series([None if t is None or lines is None else _without(t, set(lines), cut, kept) for t, lines, cut, kept in parts], dtype=object)

    shortened = shortened.asNondeterministic()  # else the filter below would cut every text again
    known = F.col("_cut_id").isNotNull()
    text = F.when(known, shortened(F.when(known, F.col(text_col)), "_cut")).otherwise(F.col(text_col))
    left = joined.withColumn(text_col, text).where(~known | (F.trim(text_col) != ""))
    return left.select(*[f"`{c}`" for c in docs.columns])
