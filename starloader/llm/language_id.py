"""Language identification by prediction by partial matching (PPM).

Each language has a tree of byte contexts: how often each byte followed the last
three, two, one and no bytes. A byte unseen after a context costs an escape to the
shorter one. The counts are frozen after training, so the exact code length of
every (context, byte) pair is computed once, and a text is scored by table look-up.
The language with the shortest code wins.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloader.llm import arrays
from starloader.llm.storage import stored

ORDER = 3
UNDETERMINED = "und"


def letters(text: str) -> bytes:
    """Lower-cased UTF-8 in which everything ASCII but letters is a blank, with blanks around."""
    return b" " * ORDER + text.lower().encode().translate(_LETTERS) + b" "


_LETTERS = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256))


def has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def grams(data: np.ndarray, length: int) -> np.ndarray:
    """The ``length`` bytes that end at each place from ``ORDER`` on, as numbers whose last byte is the newest."""
    out = data[ORDER:].astype(np.uint32)
    for back in range(1, length):
        out |= data[ORDER - back : len(data) - back].astype(np.uint32) << np.uint32(8 * back)
    return out


@dataclass
class Table:
    """Sorted keys with a row of values for each language."""

    keys: np.ndarray
    values: np.ndarray
    absent: np.ndarray

    def rows(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.minimum(np.searchsorted(self.keys, keys), max(len(self.keys) - 1, 0))
        return at, self.keys[at] == keys if len(self.keys) else np.zeros(len(keys), bool)


class ContextTrees:
    """Code lengths, in bits, under one context tree for each language."""

    def __init__(self, languages: list[str], texts: list[list[bytes]]):
        self.languages = languages
        if not languages:
            return
        counts = []
        for own in texts:
            data = np.frombuffer(b"".join(own), np.uint8)
            counts.append([np.unique(grams(data, n), return_counts=True) for n in range(1, ORDER + 2)])
        size = len(languages)
        uniform = Table(np.empty(0, np.uint32), np.empty((0, size)), np.full(size, 8.0))
        self.costs, self.escapes = [uniform], [uniform]
        for n in range(ORDER + 1):
            keys = np.unique(np.concatenate([c[n][0] for c in counts]))
            contexts = np.unique(keys >> np.uint32(8))
            escape, seen = np.zeros((len(contexts), size)), np.zeros((len(keys), size), bool)
            cost = np.zeros((len(keys), size))
            for k, own in enumerate(counts):
                grams_, times = own[n]
                at = np.searchsorted(contexts, grams_ >> np.uint32(8))
                total = np.bincount(at, times, len(contexts))
                kinds = np.bincount(at, minlength=len(contexts))
                known = total > 0
                # An escape has half a count for each different byte that followed the context.
                escape[known, k] = -np.log2(kinds[known] / (2 * total[known]))
                rows = np.searchsorted(keys, grams_)
                seen[rows, k] = True
                cost[rows, k] = -np.log2((times - 0.5) / total[at])
            shorter = self._cost(keys & np.uint32((1 << 8 * n) - 1) if n else keys, n)
            cost = np.where(seen, cost, shorter + escape[np.searchsorted(contexts, keys >> np.uint32(8))])
            self.costs.append(Table(keys, cost, uniform.absent))
            self.escapes.append(Table(contexts, escape, np.zeros(size)))
        self._slots()

    def _cost(self, keys: np.ndarray, length: int) -> np.ndarray:
        """Code length of the last byte of each key after the ``length - 1`` bytes before it."""
        if not length:
            return np.repeat(self.costs[0].absent[None], len(keys), 0)
        at, known = self.costs[length].rows(keys)
        out = np.where(known[:, None], self.costs[length].values[at], 0)
        rest = np.flatnonzero(~known)
        if len(rest):
            own = keys[rest]
            at, known = self.escapes[length].rows(own >> np.uint32(8))
            out[rest] = np.where(known[:, None], self.escapes[length].values[at], 0)
            out[rest] += self._cost(own & np.uint32((1 << 8 * (length - 1)) - 1), length - 1)
        return out

    def _slots(self) -> None:
        """A direct table of the longest grams, so that most bytes are found in one step."""
        top = self.costs[-1]
        self.shift = np.uint32(32 - max(10, int(len(top.keys) * 8).bit_length()))
        slots = self._slot(top.keys)
        size = 1 << 32 - int(self.shift)
        self.slot_keys, self.slot_costs = np.zeros(size, np.uint32), np.zeros((size, len(self.languages)), np.float32)
        self.slot_keys[slots], self.slot_costs[slots] = top.keys, top.values

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys * np.uint32(2654435769)) >> self.shift

    def lengths(self, texts: list[str]) -> np.ndarray:
        """Code length of each text (row) in each language (column)."""
        out = np.zeros((len(texts), len(self.languages)))
        for a, b in arrays.slices(texts):
            data = [letters(t) for t in texts[a:b]]
            keys = grams(np.frombuffer(b"".join(data), np.uint8), ORDER + 1)
            slots = self._slot(keys)
            costs = self.slot_costs[slots]
            rest = np.flatnonzero(self.slot_keys[slots] != keys)
            if len(rest):
                costs[rest] = self._cost(keys[rest], ORDER + 1)
            starts = np.concatenate(([0], np.cumsum([len(d) for d in data[:-1]], dtype=np.int64)))
            costs[(starts[1:, None] - np.arange(1, ORDER + 1)).ravel()] = 0  # the blanks before a text are only context
            out[a:b] = np.add.reduceat(costs, starts, axis=0, dtype=np.float64)
        return out

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """The best language and its probability, all languages being equally likely beforehand."""
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        lengths = self.lengths(texts) if texts else np.zeros((0, len(self.languages)))
        best = lengths.argmin(1) if len(texts) else np.empty(0, np.int64)
        odds = np.exp2(np.maximum(lengths.min(1, keepdims=True, initial=np.inf) - lengths, -1000))
        score = 1 / odds.sum(1)
        found = [self.languages[k] if has_letter(t) else UNDETERMINED for k, t in zip(best, texts)]
        return found, np.where([f == UNDETERMINED for f in found], 0.0, score)


def train(labelled: DataFrame, texts_per_language: int = 500, text_col: str = "text", lang_col: str = "lang") -> ContextTrees:
    """Context trees from at most ``texts_per_language`` different labelled texts of each language.

    The sample is the texts with the smallest hash, so it does not depend on order or
    partitions. It is all that reaches the driver. Rows without a label or text are left out.
    """
    known = labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).where("lang is not null and text is not null")
    totals = {row.lang: row["count"] for row in known.groupBy("lang").count().collect()}
    # Thin out by hash before sorting; three times the wanted number leaves room for repeated texts.
    share = F.lit(0.0)
    for lang, count in totals.items():
        share = F.when(F.col("lang") == lang, min(1.0, 3 * texts_per_language / count)).otherwise(share)
    few = known.withColumn("rank", F.xxhash64("text")).where((F.col("rank") / float(1 << 64) + 0.5) <= share)
    few = stored(few.dropDuplicates(["lang", "rank"]), "labelled-texts")
    texts = []
    for lang in sorted(totals):
        chosen = few.where(F.col("lang") == lang).orderBy("rank").limit(texts_per_language)
        texts.append([letters(row.text) for row in chosen.select("text").collect()])
    return ContextTrees(sorted(totals), texts)


def identify(docs: DataFrame, trees: ContextTrees, text_col: str = "text") -> DataFrame:
    """``docs`` with the columns ``lang_pred`` and ``score`` (a probability) added or replaced.

    A text that is null, empty or without a letter gets ``und`` and 0, and so does
    every text if nothing was learned. Only the text decides. The trees are no larger
    than the bounded sample they come from, so every worker gets a copy.
    """
    shared = docs.sparkSession.sparkContext.broadcast(trees)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        found, score = shared.value.predict(texts.fillna("").tolist())
        return pd.DataFrame({"lang_pred": found, "score": score})

    predict = predict.asNondeterministic()  # else a filter on the result would predict every text again
    own = [f"`{c}`" for c in docs.columns if c not in ("lang_pred", "score", "_predicted")]
    return docs.select(*own, predict(F.col(text_col)).alias("_predicted")).select(*own, "_predicted.*")
