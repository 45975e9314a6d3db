"""Count tokens without keeping them: rank-synchronous merging of many words at once.

New words of a batch lie end to end in one array of symbols. In each round every
word merges all places of its lowest-ranked pair at the same time, until no word
has a known pair left; the surviving symbols are its tokens.
"""

from __future__ import annotations

import json
import re
import unicodedata
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloader.llm import arrays

WORD_END = "</w>"


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary file."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(shown)]
    symbols = {b: chr(b) for b in shown} | {b: chr(256 + k) for k, b in enumerate(hidden)}
    return [symbols[b] for b in range(256)]


class WordTokenCounter:
    """Token counts by a word-ending BPE vocabulary: lower-cased text, white space dropped."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        if model["type"] != "BPE" or model["end_of_word_suffix"] != WORD_END:
            raise ValueError(f"{path} is not a BPE vocabulary with word ends")
        vocab = model["vocab"]
        symbols = byte_symbols()
        self.inner = np.array([vocab[s] for s in symbols], np.int64)
        self.final = np.array([vocab[s + WORD_END] for s in symbols], np.int64)
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        self.n_ids = max(vocab.values()) + 1
        keys = np.array([vocab[a] * self.n_ids + vocab[b] for a, b in merges], np.int64)
        self.merged = np.array([vocab[a + b] for a, b in merges], np.int64)
        self.rank = np.argsort(keys, kind="stable")
        self.pairs = keys[self.rank]
        special = [re.escape(t["content"]) for t in spec["added_tokens"]]
        self.special = re.compile("|".join(sorted(special, key=len, reverse=True)) or r"(?!)")
        self.cache = arrays.PieceCache(self._encode)

    def merge(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Symbols left of each word when no pair in it can merge."""
        counts = lengths.copy()
        word = np.repeat(np.arange(len(lengths)), lengths)
        while len(symbols) > 1:
            left = np.flatnonzero(word[1:] == word[:-1])
            keys = symbols[left] * self.n_ids + symbols[left + 1]
            at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
            known = self.pairs[at] == keys
            left, rank = left[known], self.rank[at[known]]
            if not len(left):
                break
            owner = word[left]
            heads = np.flatnonzero(np.concatenate(([True], owner[1:] != owner[:-1])))
            lowest = np.minimum.reduceat(rank, heads)
            take = rank == np.repeat(lowest, np.diff(np.append(heads, len(left))))
            left, rank = left[take], rank[take]
            # In a run like "aaa" the pairs overlap: merge the first, third, fifth ...
            order = np.arange(len(left))
            run = np.maximum.accumulate(np.where(np.concatenate(([True], left[1:] != left[:-1] + 1)), order, 0))
            take = (order - run) % 2 == 0
            left, rank = left[take], rank[take]
            counts -= np.bincount(word[left], minlength=len(counts))
            symbols[left] = self.merged[rank]
            keep = np.zeros(len(counts), bool)
            keep[owner] = True
            alive = keep[word]
            alive[left + 1] = False
            symbols, word = symbols[alive], word[alive]
        return counts

    def _encode(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        data = [piece.encode() for piece in pieces]
        lengths = np.array([len(d) for d in data], np.int64)
        raw = np.frombuffer(b"".join(data), np.uint8)
        symbols = self.inner[raw]
        last = np.cumsum(lengths) - 1
        symbols[last] = self.final[raw[last]]
        return np.empty(0, np.int32), self.merge(symbols, lengths)

    @staticmethod
    def _normal(text: str) -> str:
        if text.isascii():
            return text.lower()
        # Sigma has a form for word ends that lower-casing character by character does not use.
        return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()

    def count(self, texts: list[str]) -> np.ndarray:
        """Number of tokens of each text; a special token written in a text counts as one."""
        counts = np.zeros(len(texts), np.int64)
        parts, owners = [], []
        for i, text in enumerate(texts):
            begin = 0
            for match in self.special.finditer(text):
                counts[i] += 1
                parts.append(self._normal(text[begin : match.start()]))
                owners.append(i)
                begin = match.end()
            parts.append(self._normal(text[begin:] if begin else text))
            owners.append(i)
        for a, b in arrays.slices(parts):
            starts = arrays.text_starts(parts[a:b])
            text = "".join(parts[a:b])
            points = arrays.code_points(text)
            begins, ends = arrays.word_pieces(points, starts)
            rows = self.cache.find(text, points, begins, ends)
            total = np.concatenate(([0], np.cumsum(self.cache.lengths[rows])))
            edges = total[np.searchsorted(begins, starts)]
            np.add.at(counts, owners[a:b], np.diff(edges))
        return counts


@cache
def _counter(path: str) -> WordTokenCounter:
    return WordTokenCounter(path)


def count_tokens(text: Column, vocabulary: str) -> Column:
    """Tokens of each text as a long; null and empty texts have none."""

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        return pd.Series(_counter(vocabulary).count(texts.fillna("").tolist()))

    return count(text)


def token_counts(docs: DataFrame, vocabulary: str, limit: int = 2048, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Bytes and tokens of every text, and whether it exceeds ``limit`` tokens.

    One row for each input row, repeated rows and null ids included; a null text
    counts as empty. Other columns are left out, so their names cannot clash.
    """
    counted = docs.select(
        F.col(id_col).alias("doc_id"),
        F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"),
        count_tokens(F.col(text_col), vocabulary).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
