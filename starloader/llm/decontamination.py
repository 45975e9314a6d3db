"""Find benchmark items inside documents, edited copies included.

By the q-gram lemma, an item of ``m`` characters that occurs with at most ``e`` edits
shares ``m + 1 - q - q * e`` q-grams with the document, all near one diagonal of the
alignment. So shared q-grams are counted in overlapping bands of diagonals, and only
regions that reach this number are aligned, within the band.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloader.llm import arrays

Q = 8
BLOCK_BYTES = 1 << 20
ALIGNED_TOGETHER = 1024
LEAKS = "array<struct<item_id: bigint, begin: bigint, edits: bigint>>"


def normal(text: str) -> bytes:
    """Lower-cased UTF-8 with single blanks."""
    return " ".join(text.lower().split()).encode()


def packed(data: bytes) -> np.ndarray:
    """The ``Q`` bytes that begin at each place, as one number."""
    size = max(0, len(data) - Q + 1)
    return np.ndarray((size,), "<u8", data, strides=(1,)) if size else np.empty(0, np.uint64)


def banded_edits(items: list[bytes], texts: list[bytes], lows: np.ndarray, width: int, budgets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each pair, the fewest edits that turn the item into a substring of the text, and where that ends.

    Only ``width`` diagonals (place in the text less place in the item) from ``lows`` on are
    filled. More edits than the budget are reported as one more than it.
    """
    lengths, far = np.array([len(i) for i in items]), (budgets + 1)[:, None]
    size, longest = np.array([len(t) for t in texts])[:, None], int(lengths.max())
    item, window = np.zeros((len(items), longest), np.int16), np.full((len(items), longest + width), -1, np.int16)
    for k, (own, text, low) in enumerate(zip(items, texts, lows.tolist())):
        item[k, : len(own)] = np.frombuffer(own, np.uint8)
        part = np.frombuffer(text, np.uint8)[max(low, 0) : max(low + longest + width, 0)]
        window[k, max(-low, 0) : max(-low, 0) + len(part)] = part[: max(longest + width - max(-low, 0), 0)]
    shifts = np.arange(width)
    places = lows[:, None] + shifts
    row = np.where((places >= 0) & (places <= size), 0, far)
    edits, ends = np.empty(len(items), np.int64), np.empty(len(items), np.int64)
    for k in range(longest):
        step = row + (window[:, k : k + width] != item[:, k : k + 1])
        step[:, :-1] = np.minimum(step[:, :-1], row[:, 1:] + 1)
        places += 1
        step[(places < 0) | (places > size)] = longest + width
        row = np.minimum(np.minimum.accumulate(step - shifts, axis=1) + shifts, far)
        done = np.flatnonzero(lengths == k + 1)
        if len(done):
            best = row[done].argmin(1)
            edits[done], ends[done] = row[done, best], places[done, best]
    return edits, ends


@dataclass
class ItemIndex:
    """The q-grams of a bounded set of items."""

    ids: list[int]
    texts: list[bytes]
    error_rate: float

    def __post_init__(self) -> None:
        lengths = np.array([len(t) for t in self.texts], np.int64)
        self.budgets = np.minimum((self.error_rate * lengths).astype(np.int64), np.maximum(lengths - Q, 0) // Q)
        self.least = np.maximum(lengths + 1 - Q - Q * self.budgets, 1)
        grams = [packed(t) for t in self.texts]
        owners = np.repeat(np.arange(len(grams)), [len(g) for g in grams])
        places = np.concatenate([np.arange(len(g)) for g in grams] or [np.empty(0, np.int64)])
        keys = np.concatenate(grams or [np.empty(0, np.uint64)])
        order = np.argsort(keys, kind="stable")
        self.owners, self.places = owners[order], places[order]
        self.keys, self.begins, self.counts = np.unique(keys[order], return_index=True, return_counts=True)
        self.filter = np.zeros(1 << 21, bool)
        self.filter[self._slot(self.keys)] = True

    @staticmethod
    def _slot(keys: np.ndarray) -> np.ndarray:
        return (keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(43)

    def search(self, texts: list[str]) -> list[list[dict]]:
        """For each text the items in it, with the place in the normalised text and the number of edits."""
        found: list[list[dict]] = [[] for _ in texts]
        if not len(self.keys):
            return found
        for a, b in arrays.slices(texts):
            data = [normal(t) for t in texts[a:b]]
            starts = np.concatenate(([0], np.cumsum([len(d) + 1 for d in data])))
            keys = packed(b"\n".join(data))
            at = np.flatnonzero(self.filter[self._slot(keys)])
            row = np.minimum(np.searchsorted(self.keys, keys[at]), len(self.keys) - 1)
            hit = self.keys[row] == keys[at]
            at, row = at[hit], row[hit]
            if not len(at):
                continue
            times = self.counts[row]
            entries = arrays.ragged_take(np.arange(len(self.owners)), self.begins[row], times)
            item, at = self.owners[entries], np.repeat(at, times)
            doc = np.searchsorted(starts, at, side="right") - 1
            diagonal = at - starts[doc] - self.places[entries]
            # An alignment drifts by no more than the budget, so one of two overlapping bands holds all its q-grams.
            lane = diagonal // (self.budgets[item] + 1)
            lowest, span = int(lane.min()) - 1, int(lane.max() - lane.min()) + 2
            pair = (doc * len(self.ids) + item) * span - lowest
            bands = np.concatenate((pair + lane, pair + lane - 1))
            places = np.tile(self.places[entries], 2)
            keys, shared = np.unique(bands, return_counts=True)
            least = self.least[keys // span % len(self.ids)]
            keys, least = keys[shared >= least], least[shared >= least]
            kept = np.isin(bands, keys)
            # Of the bands that pass, count each place of the item once.
            once = np.unique(np.searchsorted(keys, bands[kept]) << 32 | places[kept]) >> 32
            keys = keys[np.bincount(once, minlength=len(keys)) >= least]
            best: dict[tuple[int, int], tuple[int, int]] = {}
            open_bands = []
            for key in keys.tolist():
                (d, i), k = divmod(key // span, len(self.ids)), key % span + lowest
                budget = int(self.budgets[i])
                low = k * (budget + 1) - budget
                exact = data[d].find(self.texts[i], max(low, 0), max(low + 4 * budget + 2 + len(self.texts[i]), 0))
                if exact >= 0:
                    best[d, i] = min(best.get((d, i), (1, 0)), (0, exact))
                else:
                    open_bands.append((d, i, low))
            open_bands = [x for x in open_bands if x[:2] not in best]
            for begin in range(0, len(open_bands), ALIGNED_TOGETHER):
                docs, own, lows = map(list, zip(*open_bands[begin : begin + ALIGNED_TOGETHER]))
                budgets = self.budgets[own]
                edits, ends = banded_edits([self.texts[i] for i in own], [data[d] for d in docs], np.array(lows), 4 * int(budgets.max()) + 2, budgets)
                for d, i, count, end in zip(docs, own, edits.tolist(), ends.tolist()):
                    if count <= self.budgets[i]:
                        best[d, i] = min(best.get((d, i), (count, end)), (count, max(0, end - len(self.texts[i]))))
            for (d, i), (edits, begin) in sorted(best.items()):
                found[a + d].append({"item_id": self.ids[i], "begin": begin, "edits": edits})
        return found


def with_leaks(docs: DataFrame, items: DataFrame, error_rate: float = 0.1, text_col: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """``docs`` with a column ``leaks``: the items that occur in the text with edits on at most ``error_rate`` of their bytes.

    Case and white space do not count as edits. Items shorter than ``Q`` bytes are too
    short to tell a leak and are left out, as are null ones; a null document has no leaks.
    Items go to the workers in blocks of about ``BLOCK_BYTES``, so any number of them can
    be searched.
    """
    own = items.select(F.col(item_id).cast("long").alias("id"), F.col(item_text).alias("text")).where("id is not null and text is not null").distinct()
    total = own.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-total // BLOCK_BYTES) or 1
    names = [c for c in docs.columns if c != "leaks"]
    found = docs.select(*[f"`{c}`" for c in names], F.array().cast(LEAKS).alias("leaks"))
    for block in range(blocks):
        rows = [(r.id, normal(r.text)) for r in own.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).orderBy("id", "text").collect()]
        rows = [r for r in rows if len(r[1]) >= Q]
        index = docs.sparkSession.sparkContext.broadcast(ItemIndex([r[0] for r in rows], [r[1] for r in rows], error_rate))
        found = found.withColumn("leaks", F.concat("leaks", _searched(F.col(text_col), index)))
    return found


def _searched(text: Column, index: Broadcast[ItemIndex]) -> Column:
    @F.pandas_udf(LEAKS)
    def search(texts: pd.Series) -> pd.Series:
        return pd.Series(index.value.search(texts.fillna("").tolist()), dtype=object)

    return search(text)
