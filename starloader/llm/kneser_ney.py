"""Interpolated modified Kneser-Ney language model over word sequences.

Spark counts the words of the training texts, then their sequences of ``order`` words.
Each shorter order follows from the one above it: a sequence counts once for every
different word seen before it. The counts are stored as sorted hash arrays in the shared
folder, a file for each range of keys, and workers map these files into memory to score
texts; no process ever loads the model whole.

All sequences with the same history (the words before the last one) share a file, so
that how often a history goes on, and in how many ways, is counted where it is stored.
Histories made only of words that are frequent enough to fill a file are dealt out over
all files instead, and their totals are added up in a table of their own.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloader.llm import arrays, storage

SLICE_CHARS = 1 << 21
WORDS_PER_FILE = 1 << 21
TOKENS_PER_FILE = 1 << 22
HELD_KEYS = 1 << 21
_MIX = np.uint64(0x9E3779B97F4A7C15)
_HALF = np.uint64(32)
UNKNOWN = (1 << 32) - 1
ROWS = "name string, part long, data array<binary>"


def spread(keys: np.ndarray) -> np.ndarray:
    """Keys spread evenly over 64 bits; different keys stay different."""
    keys = (keys ^ keys >> _HALF) * _MIX
    return keys ^ keys >> _HALF


def sequence_keys(columns: list[np.ndarray]) -> np.ndarray:
    """A key of each sequence of word numbers: exact for one or two words, a 64-bit hash for more."""
    keys = columns[0].astype(np.uint64)
    for k, column in enumerate(columns[1:]):
        keys = spread(keys) if k else keys
        keys = (keys << _HALF | keys >> _HALF) ^ column.astype(np.uint64)
    return spread(keys)


def words_of(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the words of all texts, A-Z lower-cased, and where each text begins among them; the number of words comes last."""
    data = [t.encode().lower() for t in texts]
    joined = np.frombuffer(b" ".join(data), np.uint8)
    blank = np.concatenate(([True], (joined == 32) | ((joined >= 9) & (joined <= 13)), [True]))
    edges = np.flatnonzero(blank[1:] != blank[:-1])
    starts = np.cumsum([0, *(len(d) + 1 for d in data)])
    return arrays.piece_keys(joined, edges[::2], edges[1::2]), np.searchsorted(edges[::2], starts)


def summed(keys: np.ndarray, counts: np.ndarray, *columns: np.ndarray) -> tuple[np.ndarray, ...]:
    """Different rows of keys and ``columns`` in the order of their keys, with the sums of their counts.

    Rows are different if their key or the last of their columns is.
    """
    order = np.lexsort((*columns[-1:], keys)) if columns else np.argsort(keys)
    keys, counts, *columns = (x[order] for x in (keys, counts, *columns))
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    for column in columns[-1:]:
        new[1:] |= column[1:] != column[:-1]
    first = np.flatnonzero(new)
    return keys[first], np.add.reduceat(counts, first, dtype=np.int64) if len(keys) else counts, *(c[first] for c in columns)


class _Counter:
    """Sums counts of rows and gives them out, packed by ranges of keys, whenever it holds many."""

    def __init__(self, name: str, bits: int):
        self.name, self.bits, self.parts, self.size = name, bits, [], 0

    def add(self, keys: np.ndarray, *columns: np.ndarray) -> Iterator[pd.DataFrame]:
        self.parts.append(summed(keys, np.ones(len(keys), np.int64), *columns))
        self.size += len(self.parts[-1][0])
        if self.size > HELD_KEYS:
            self._join()
            if self.size > HELD_KEYS // 2:
                yield from self.flush()

    def _join(self) -> None:
        self.parts = [summed(*(np.concatenate(x) for x in zip(*self.parts)))]
        self.size = len(self.parts[0][0])

    def flush(self) -> Iterator[pd.DataFrame]:
        if self.parts:
            self._join()
            keys, counts, *columns = self.parts[0]
            yield packed_rows(self.name, file_of(keys, self.bits), *(columns or [keys]), counts)
            self.parts, self.size = [], 0


def file_of(keys: np.ndarray, bits: int) -> np.ndarray:
    return (keys >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(keys), np.int64)


def smallest(values: np.ndarray) -> np.ndarray:
    """The same whole numbers in the smallest type that holds them."""
    return values.astype(np.min_scalar_type(int(values.max(initial=0))))


def packed_rows(name: str, parts: np.ndarray, *columns: np.ndarray) -> pd.DataFrame:
    """One row for each part, with its piece of every column.

    Pieces are sorted by their first two columns, and bytes of equal weight stand together:
    both make them compress well.
    """
    order = np.lexsort((*columns[1::-1], parts))
    parts, columns = parts[order], [c[order] for c in columns]
    edges = np.flatnonzero(np.concatenate(([True], parts[1:] != parts[:-1], [True]))) if len(parts) else np.zeros(1, np.int64)
    data, packer = [], zstandard.ZstdCompressor(level=1)
    for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
        pieces = [smallest(c[a:b]) for c in columns]
        data.append([c.dtype.str.encode() + b" " + packer.compress(c.view(np.uint8).reshape(len(c), -1).T.tobytes()) for c in pieces])
    return pd.DataFrame({"name": name, "part": parts[edges[:-1]], "data": data})


def unpacked(data: pd.Series) -> list[np.ndarray]:
    """The columns of all packed rows, put end to end, each in the smallest type that holds its numbers."""
    columns = []
    for column in zip(*data):
        parts = []
        for kind, _, raw in (bytes(x).partition(b" ") for x in column):
            kind = np.dtype(kind.decode())
            parts.append(np.frombuffer(zstandard.decompress(raw), np.uint8).reshape(kind.itemsize, -1).T.copy().view(kind).ravel())
        columns.append(np.concatenate(parts))
    return columns


def _save(path: str, values: np.ndarray) -> None:
    """Write an array so that its file is either whole or absent, also if a task runs twice."""
    kind = STORED.get(path.rpartition(".")[2])
    values = kind.packed(values) if kind else values
    partial = f"{path}.{TaskContext.get().taskAttemptId()}"
    with open(partial, "wb") as file:
        np.save(file, values)
    os.replace(partial, f"{path}.npy")


class Counts:
    """Counts in a byte each; the few from 255 on stand before them, with their places."""

    def __init__(self, data: np.ndarray):
        large = int(data[:8].view(np.int64)[0])
        self.places, self.values = data[8 : 8 + 16 * large].view(np.int64).reshape(2, large)
        self.small = data[8 + 16 * large :]

    @staticmethod
    def packed(values: np.ndarray) -> np.ndarray:
        places = np.flatnonzero(values >= 255)
        large = np.concatenate(([len(places)], places, values[places])).astype(np.int64)
        return np.concatenate((large.view(np.uint8), np.minimum(values, 255).astype(np.uint8)))

    def __getitem__(self, at: np.ndarray) -> np.ndarray:
        found = self.small[at].astype(np.int64)
        large = found == 255
        if large.any():
            found[large] = self.values[np.searchsorted(self.places, at[large])]
        return found


class WordNumbers:
    """Word numbers in three bytes each, or in four if one needs them: the two lower bytes of all, then the rest."""

    def __init__(self, data: np.ndarray):
        self.size = int(data[:8].view(np.int64)[0])
        self.low, high = data[8 : 8 + 2 * self.size].view(np.uint16), data[8 + 2 * self.size :]
        self.high = high if len(high) == self.size else high.view(np.uint16)

    @staticmethod
    def packed(numbers: np.ndarray) -> np.ndarray:
        parts = np.array([len(numbers)], np.int64), numbers.astype(np.uint16), smallest(numbers >> 16)
        return np.concatenate([p.view(np.uint8) for p in parts])

    def __len__(self) -> int:
        return self.size

    def __getitem__(self, at: np.ndarray) -> np.ndarray:
        return self.high[at].astype(np.int64) << 16 | self.low[at]


#: How the columns of these kinds are stored; others are plain arrays.
STORED = {"counts": Counts, "before": Counts, "follows": Counts, "words": WordNumbers}


def _load(path: str) -> np.ndarray | Counts | WordNumbers:
    data = np.load(f"{path}.npy", mmap_mode="r")
    kind = STORED.get(path.rpartition(".")[2])
    return kind(data) if kind else data


@dataclass
class HashArrays:
    """Sorted keys in files by range, found by binary search in mapped memory."""

    folder: str
    name: str
    bits: int
    sizes: dict[int, int]
    _open: dict[str, np.ndarray | Counts | WordNumbers] = field(default_factory=dict)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_open": {}}

    @cached_property
    def offsets(self) -> np.ndarray:
        return np.cumsum([0, *(self.sizes.get(k, 0) for k in range(1 << self.bits))])

    def column(self, part: int, kind: str) -> np.ndarray | Counts | WordNumbers:
        path = f"{self.folder}/{self.name}-{part}.{kind}"
        if path not in self._open:
            self._open[path] = _load(path)
        return self._open[path]

    def find(self, keys: np.ndarray, kinds: tuple[str, ...] = ()) -> tuple[np.ndarray, ...]:
        """The number of each key among all, or -1, and its values of the given kinds, or 0."""
        keys, inverse = np.unique(keys, return_inverse=True)
        edges = np.searchsorted(file_of(keys, self.bits), np.arange((1 << self.bits) + 1))
        place, values = np.full(len(keys), -1), [np.zeros(len(keys), np.int64) for _ in kinds]
        for part in np.flatnonzero(np.diff(edges)).tolist():
            if not self.sizes.get(part):
                continue
            own = slice(edges[part], edges[part + 1])
            held = self.column(part, "keys")
            at = np.minimum(np.searchsorted(held, keys[own]), len(held) - 1)
            known = np.flatnonzero(held[at] == keys[own])
            place[own][known] = at[known] + self.offsets[part]
            for out, kind in zip(values, kinds):
                out[own][known] = self.column(part, kind)[at[known]]
        return place[inverse], *(v[inverse] for v in values)


def discounts(times: np.ndarray) -> np.ndarray:
    """Modified Kneser-Ney discounts of counts 0, 1, 2 and 3 or more, from how many items have counts 1 to 4."""
    n1, n2, n3, n4 = (float(t) for t in times)
    if not (n1 and n2 and n3 and n4):
        return np.array([0, 0.5, 0.5, 0.5])  # too little text to estimate them
    y = n1 / (n1 + 2 * n2)
    return np.clip([0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3], 0, [0, 1, 2, 3])


def position(words: np.ndarray, low: np.ndarray, high: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Where each wanted word stands in its own sorted range of ``words``, or -1."""
    last = high
    while (unsure := low < high).any():
        middle = (low + high) // 2
        less = unsure & (words[np.minimum(middle, len(words) - 1)] < wanted)
        low, high = np.where(less, middle + 1, low), np.where(unsure & ~less, middle, high)
    found = (low < last) & (words[np.minimum(low, len(words) - 1)] == wanted)
    return np.where(found, low, -1)


@dataclass
class Sequences:
    """Counts of the sequences of some length, found by history and last word.

    Most histories have a single word after them. They are kept apart: all their totals
    follow from the one count.
    """

    folder: str
    length: int
    bits: int
    parts: set[int]
    frequent: np.ndarray
    totals: HashArrays
    discounts: np.ndarray
    _open: dict[str, np.ndarray | Counts | WordNumbers] = field(default_factory=dict)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_open": {}}

    def column(self, part: int, kind: str) -> np.ndarray | Counts | WordNumbers:
        path = f"{self.folder}/sequences{self.length}-{part}.{kind}"
        if path not in self._open:
            self._open[path] = _load(path)
        return self._open[path]

    def _held(self, part: int, kind: str, histories: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of the histories that a file has, and which of ``own`` they belong to."""
        held = self.column(part, f"{kind}.histories")
        at = np.searchsorted(held, histories[own])
        known = np.flatnonzero(at < len(held))
        known = known[held[at[known]] == histories[own[known]]]
        return at[known], own[known]

    def find(self, columns: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """The count of each sequence; and of its history the total, and how many words follow it once, twice and more often."""
        places, histories, dealt = placed(columns, self.frequent)
        order = np.argsort(places)
        edges = np.searchsorted(file_of(places[order], self.bits), np.arange((1 << self.bits) + 1))
        counts, follows = np.zeros(len(places), np.int64), np.zeros((len(places), 4), np.int64)
        for part in np.flatnonzero(np.diff(edges)).tolist():
            if part not in self.parts:
                continue
            own = order[edges[part] : edges[part + 1]]
            at, hit = self._held(part, "single", histories, own)
            if len(hit):
                seen = self.column(part, "single.counts")[at]
                counts[hit] = np.where(self.column(part, "single.words")[at] == columns[-1][hit], seen, 0)
                follows[hit, 0] = seen
                follows[hit, np.minimum(seen, 3)] = 1
            at, hit = self._held(part, "several", histories, own)
            if len(hit):
                follows[hit] = self.column(part, "several.follows")[4 * at[:, None] + np.arange(4)]
                starts = self.column(part, "several.starts")
                place = position(self.column(part, "several.words"), starts[at].astype(np.int64), starts[at + 1].astype(np.int64), columns[-1][hit])
                counts[hit] = np.where(place < 0, 0, self.column(part, "several.counts")[place])
        if dealt.any():
            follows[dealt] = np.stack(self.totals.find(histories[dealt], FOLLOWS)[1:], 1)
        return counts, follows


FOLLOWS = ("total", "once", "twice", "more")


def placed(columns: list[np.ndarray], frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The key that tells a sequence's file, the key of its history, and whether the history is dealt out over all files."""
    histories = sequence_keys(columns[:-1])
    dealt = np.full(len(histories), len(frequent) > 0)
    for column in columns[:-1] if len(frequent) else []:
        dealt &= np.isin(column, frequent)
    return np.where(dealt, spread(~histories ^ spread(columns[-1].astype(np.uint64))), histories), histories, dealt


def sequences(numbers: np.ndarray, starts: np.ndarray, length: int, end: int) -> list[np.ndarray]:
    """For every word and text end, the ``length - 1`` words before it and itself, as columns; ``end + 1`` stands before a text.

    ``starts`` tells where each text begins among ``numbers``, in which every text has its end.
    """
    offset = np.arange(len(numbers)) - np.repeat(starts[:-1], np.diff(starts))
    columns = [numbers]
    for back in range(1, length):
        column = np.full(len(numbers), end + 1)
        column[back:] = numbers[:-back]
        column[offset < back] = end + 1
        columns.insert(0, column)
    return columns


@dataclass
class Model:
    """Where the counts are, and the few totals that scoring needs. Word number ``end`` closes a text, ``end + 1`` opens it."""

    words: HashArrays
    levels: list[Sequences]
    texts: int
    tokens: int
    end_before: int
    word_discounts: np.ndarray
    n_pairs: int
    reserve: float

    @property
    def end(self) -> int:
        return int(self.words.offsets[-1])

    def score(self, texts: list[str]) -> pd.DataFrame:
        """Tokens, known tokens, and log10 probabilities under single-word counts and under the model."""
        keys, starts = words_of(texts)
        number, count, before = self.words.find(keys, ("counts", "before"))
        number, count, before = (np.insert(x, starts[1:], e) for x, e in ((number, self.end), (count, self.texts), (before, self.end_before)))
        starts = starts + np.arange(len(starts))
        kinds = self.end + (self.texts > 0)
        probability = (before - self.word_discounts[np.minimum(before, 3)]) / max(self.n_pairs, 1) + self.reserve / (kinds + 1)
        columns = sequences(np.where(number < 0, UNKNOWN, number), starts, len(self.levels) + 1, self.end)
        for level in self.levels:
            seen, follows = level.find(columns[-level.length :])
            total = np.maximum(follows[:, 0], 1)
            longer = (seen - level.discounts[np.minimum(seen, 3)] + (follows[:, 1:] @ level.discounts[1:]) * probability) / total
            probability = np.where(follows[:, 0] > 0, longer, probability)
        return pd.DataFrame({
            "n_tokens": np.diff(starts),
            "n_known": np.add.reduceat((count > 0).astype(np.int64), starts[:-1]),
            "base_score": np.add.reduceat(np.log10((count + 1) / (self.tokens + kinds + 1)), starts[:-1]),
            "score": np.add.reduceat(np.log10(probability), starts[:-1]),
        })


def _bits(items: int, each: int) -> int:
    return max(0, int(np.ceil(np.log2(max(items, 1) / each))))


def _about(name: str, part: int, *numbers: np.ndarray) -> pd.DataFrame:
    """A row of figures about a finished file; later steps pass it on."""
    return pd.DataFrame({"name": [f"about {name}"], "part": [part], "data": [[np.asarray(n, np.int64).tobytes() for n in numbers]]})


def _times(counts: np.ndarray) -> np.ndarray:
    return np.bincount(np.minimum(counts, 5).astype(np.int64), minlength=6)[1:5]


def train(texts: DataFrame, text_col: str = "text", order: int = 3, per_file: int = TOKENS_PER_FILE) -> Model:
    """Count the words and the sequences of up to ``order`` words of all texts and store them. A null text counts as empty.

    A file holds about ``per_file`` sequences. One row of figures for each file reaches the
    driver, and the numbers of words that occur at least ``per_file`` times.
    """
    if order < 2:
        raise ValueError("the order must be 2 or more")
    folder = storage.mounted(storage.shared_folder(texts.sparkSession, "language-model"))
    texts = texts.select(F.coalesce(text_col, F.lit("")).alias("text"))
    n_texts, size = texts.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    # A word takes about six bytes; the files only differ in size if it does not.
    word_bits, bits = _bits(size // 24, WORDS_PER_FILE), _bits(size // 6, per_file)

    def count_words(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = _Counter("words", word_bits)
        for frame in frames:
            part = frame["text"].tolist()
            for a, b in arrays.slices(part, SLICE_CHARS):
                yield from counter.add(words_of(part[a:b])[0])
        yield from counter.flush()

    def save_words(rows: pd.DataFrame) -> pd.DataFrame:
        part = int(rows["part"].iloc[0])
        keys, counts = summed(*unpacked(rows["data"]))
        _save(f"{folder}/words-{part}.keys", keys.astype(np.uint64))
        _save(f"{folder}/words-{part}.counts", counts)
        return _about("words", part, [len(keys), counts.sum()], np.flatnonzero(counts >= per_file))

    def figures(rows: DataFrame) -> dict[tuple[str, int], list[np.ndarray]]:
        return {(r["name"].removeprefix("about "), r["part"]): [np.frombuffer(bytes(d), np.int64) for d in r["data"]] for r in rows.collect()}

    files = {part: about for (_, part), about in figures(texts.mapInPandas(count_words, ROWS).groupBy("part").applyInPandas(save_words, ROWS)).items()}
    words = HashArrays(folder, "words", word_bits, {part: int(f[0][0]) for part, f in files.items()})
    offsets, tokens = words.offsets, sum(int(f[0][1]) for f in files.values()) + n_texts
    end = int(offsets[-1])
    if end + 2 > UNKNOWN:
        raise ValueError("too many different words for 32-bit numbers")
    frequent = np.concatenate([f[1] + offsets[part] for part, f in files.items()] + [np.full(int(n_texts >= per_file), end + 1)]).astype(np.int64)

    def count_sequences(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = _Counter(f"sequences{order}", bits)
        for frame in frames:
            part = frame["text"].tolist()
            for a, b in arrays.slices(part, SLICE_CHARS):
                keys, starts = words_of(part[a:b])
                numbers = np.insert(words.find(keys)[0], starts[1:], end)
                columns = [c.astype(np.uint32) for c in sequences(numbers, starts + np.arange(len(starts)), order, end)]
                yield from counter.add(placed(columns, frequent)[0], *columns)
        yield from counter.flush()

    def save_sequences(length: int, part: int, counts: np.ndarray, columns: list[np.ndarray]) -> Iterator[pd.DataFrame]:
        """Store the sequences of one file, and give out those a word shorter and the totals of histories dealt out."""
        histories, counts, *columns = summed(sequence_keys(columns[:-1]), counts, *columns)
        first = np.flatnonzero(np.concatenate(([True], histories[1:] != histories[:-1])))
        follows = [np.add.reduceat(x.astype(np.int64), first) for x in (counts, counts == 1, counts == 2, counts > 2)]
        size = np.diff(first, append=len(counts))
        single, path = size == 1, f"{folder}/sequences{length}-{part}"
        for kind, own in (("single", single), ("several", ~single)):
            rows = np.repeat(own, size)
            _save(f"{path}.{kind}.histories", histories[first[own]])
            _save(f"{path}.{kind}.words", columns[-1][rows])
            _save(f"{path}.{kind}.counts", counts[rows])
        _save(f"{path}.several.starts", np.cumsum([0, *size[~single]]).astype(np.uint32))
        _save(f"{path}.several.follows", np.stack(follows, 1)[~single].ravel())
        yield _about(f"sequences{length}", part, _times(counts), [len(counts)])
        dealt = placed([c[first] for c in columns], frequent)[2]
        yield packed_rows(f"totals{length}", file_of(histories[first][dealt], bits), histories[first][dealt], *(f[dealt] for f in follows))
        shorter = columns[1:]
        if length > 2:
            keys, times, *shorter = summed(placed(shorter, frequent)[0], np.ones(len(counts), np.int64), *shorter)
            yield packed_rows(f"sequences{length - 1}", file_of(keys, bits), *shorter, times)
        else:
            numbers, times = summed(shorter[0].astype(np.int64), np.ones(len(counts), np.int64))
            yield packed_rows("before", np.searchsorted(offsets[1:], numbers, side="right"), numbers, times)

    def save_totals(name: str, part: int, histories: np.ndarray, follows: list[np.ndarray]) -> pd.DataFrame:
        keys, inverse = np.unique(histories.astype(np.uint64), return_inverse=True)
        _save(f"{folder}/{name}-{part}.keys", keys)
        for kind, values in zip(FOLLOWS, follows):
            _save(f"{folder}/{name}-{part}.{kind}", np.bincount(inverse, values, len(keys)).astype(np.int64))
        return _about(name, part, [len(keys)])

    def save_before(part: int, numbers: np.ndarray, times: np.ndarray) -> pd.DataFrame:
        """How many different words stand before each word, beside the other columns of its file; the text end has no file."""
        _, before = summed(numbers, times)
        if part < 1 << word_bits:
            _save(f"{folder}/words-{part}.before", before)
        return _about("before", part, _times(before), [len(before), before.sum()])

    def save(rows: pd.DataFrame) -> pd.DataFrame:
        name, part = rows["name"].iloc[0], int(rows["part"].iloc[0])
        if name.startswith("about "):
            return rows
        first, *columns = unpacked(rows["data"])
        if name.startswith("totals"):
            return save_totals(name, part, first, columns)
        if name == "before":
            return save_before(part, first, columns[0])
        return pd.concat(save_sequences(len(columns), part, columns[-1], [first, *columns[:-1]]), ignore_index=True)

    rows = texts.mapInPandas(count_sequences, ROWS)
    for _ in range(order):
        rows = rows.groupBy("name", "part").applyInPandas(save, ROWS)
    about = figures(rows)

    def summary(name: str) -> dict[int, list[np.ndarray]]:
        return {part: f for (own, part), f in about.items() if own == name}

    levels = []
    for length in range(2, order + 1):
        found = summary(f"sequences{length}")
        totals = HashArrays(folder, f"totals{length}", bits, {part: int(f[0][0]) for part, f in summary(f"totals{length}").items()})
        cuts = discounts(sum((f[0] for f in found.values()), np.zeros(4, np.int64)))
        levels.append(Sequences(folder, length, bits, set(found), frequent, totals, cuts))
    found = summary("before")
    times = sum((f[0] for f in found.values()), np.zeros(4, np.int64))
    kinds, n_pairs = (int(sum(f[1][k] for f in found.values())) for k in (0, 1))
    own = discounts(times)
    reserve = (own[1] * times[0] + own[2] * times[1] + own[3] * (kinds - times[0] - times[1])) / n_pairs if n_pairs else 1.0
    end_before = int(found[1 << word_bits][1][1]) if n_pairs else 0
    return Model(words, levels, n_texts, tokens, end_before, own, n_pairs, float(reserve))


_MODELS: dict[str, Model] = {}


def scores(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score`` of every row; null texts count as empty."""
    schema = "n_tokens long, n_known long, base_score double, score double"

    @F.pandas_udf(schema)
    def score(texts: pd.Series) -> pd.DataFrame:
        own = _MODELS.setdefault(model.words.folder, model)  # keeps the files mapped between batches
        part = texts.fillna("").tolist()
        found = [own.score(part[a:b]) for a, b in arrays.slices(part, SLICE_CHARS)]
        return pd.concat(found, ignore_index=True) if found else pd.DataFrame(columns=["n_tokens", "n_known", "base_score", "score"])

    rows = docs.select(F.col(id_col).alias("doc_id"), score(F.col(text_col)).alias("s"))
    return rows.select("doc_id", "s.n_tokens", "s.n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "s.base_score", "s.score")
