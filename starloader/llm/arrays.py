"""Text as numpy arrays: code points of many texts at once, cut into pieces.

The tokenizer operators share this module. A batch of texts becomes one array
of code points; pieces (the matches of a tokenizer's split pattern) are found
with array comparisons, and each piece gets a 64-bit key, so that a repeated
piece is encoded once per worker.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
from tokenizers import Regex, pre_tokenizers

LETTER, NUMBER, SPACE = 1, 2, 3
SLICE_CHARS = 1 << 18
_SUFFIXES = (("s",), ("t",), ("m",), ("d",), ("r", "e"), ("v", "e"), ("l", "l"))


@cache
def char_classes() -> np.ndarray:
    """Class of every code point: letter, number, white space, or 0.

    Read from the tokenizer library's own pattern engine, so that both follow
    the same version of Unicode.
    """
    table = np.zeros(0x110000, np.uint8)
    every = [*range(1, 0xD800), *range(0xE000, 0x110000)]
    parts = ["".join(map(chr, every[i : i + 4096])) for i in range(0, len(every), 4096)]
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\s+")):
        split = pre_tokenizers.Split(Regex(pattern), "removed", invert=True)
        for part in parts:
            table[code_points("".join(piece for piece, _ in split.pre_tokenize_str(part)))] = kind
    return table


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def slices(texts: list[str] | list[bytes], limit: int = SLICE_CHARS) -> Iterator[tuple[int, int]]:
    """Ranges of texts with about ``limit`` characters together; a longer text stands alone."""
    begin = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > limit:
            yield begin, i
            begin, size = i, 0
        size += len(text)
    if begin < len(texts):
        yield begin, len(texts)


def text_starts(texts: list[str]) -> np.ndarray:
    """Offset of each text in their concatenation, and the total length."""
    return np.concatenate(([0], np.cumsum([len(t) for t in texts], dtype=np.int64)))


def _contractions(points: np.ndarray, at: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of the apostrophes ``at``, those that begin 's, 't, 're, 've, 'm, 'll or 'd, and their lengths."""
    padded = np.concatenate((points, np.zeros(3, points.dtype)))
    length = np.zeros(len(at), np.int64)
    for suffix in _SUFFIXES:
        hit = at + len(suffix) < ends
        for k, char in enumerate(suffix, 1):
            hit &= padded[at + k] == ord(char)
        length[hit & (length == 0)] = len(suffix) + 1
    return at[length > 0], length[length > 0]


def byte_level_pieces(points: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pieces of the byte-level pattern, in which a space joins the word after it.

    The pattern is ``'s|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+|
    ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+``. ``starts`` are the offsets of the
    texts with the total length last. Returns begins and ends of the pieces,
    which cover every character.
    """
    n = len(points)
    if not n:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    kind = char_classes()[points]
    first = np.zeros(n + 1, bool)
    first[starts[:-1]] = True
    first[n] = True
    change = np.empty(n, bool)
    change[0] = True
    np.not_equal(kind[1:], kind[:-1], out=change[1:])
    change |= first[:n]
    space = kind == SPACE
    after_blank = np.zeros(n, bool)
    after_blank[1:] = points[:-1] == 32
    after_blank &= ~first[:n] & ~space
    begin = change & ~after_blank
    last_space = space.copy()
    last_space[:-1] &= ~space[1:]
    last_space &= ~first[1:]
    begin |= last_space
    quote = np.flatnonzero((points == 39) & begin)
    if len(quote):
        ends = starts[np.searchsorted(starts, quote, side="right")]
        at, length = _contractions(points, quote, ends)
        begin[at + 1] = False
        inside = at + length
        begin[inside[inside < n]] = True
        # A blank right after a contraction still belongs to what follows it; its own begin is set already.
    begins = np.flatnonzero(begin)
    return begins, np.append(begins[1:], n)


def word_pieces(points: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pieces of ``'s|'t|'re|'ve|'m|'ll|'d|[\\p{L}]+|[\\p{N}]|[^\\s\\p{L}\\p{N}]+``; white space is dropped."""
    n = len(points)
    if not n:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    kind = char_classes()[points]
    begin = np.empty(n, bool)
    begin[0] = True
    np.not_equal(kind[1:], kind[:-1], out=begin[1:])
    begin |= kind == NUMBER
    begin[starts[:-1][starts[:-1] < n]] = True
    quote = np.flatnonzero((points == 39) & begin)
    if len(quote):
        ends = starts[np.searchsorted(starts, quote, side="right")]
        at, length = _contractions(points, quote, ends)
        begin[at + 1] = False
        inside = at + length
        begin[inside[inside < n]] = True
    begins = np.flatnonzero(begin)
    ends = np.append(begins[1:], n)
    keep = kind[begins] != SPACE
    return begins[keep], ends[keep]


def piece_keys(values: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit key of each non-empty piece: the sum of well-mixed (character, position) numbers.

    Different pieces share a key with a chance of about 2**-64 a pair.
    """
    if not len(begins):
        return np.empty(0, np.uint64)
    lengths = ends - begins
    if begins[0] == 0 and ends[-1] == len(values) and (begins[1:] == ends[:-1]).all():
        picked, at = values, begins
    else:
        at = np.concatenate(([0], np.cumsum(lengths[:-1])))
        picked = values[np.arange(int(lengths.sum())) + np.repeat(begins - at, lengths)]
    mixed = np.arange(len(picked), dtype=np.uint64)
    mixed -= np.repeat(at.astype(np.uint64), lengths)
    mixed <<= np.uint64(21)
    mixed += picked
    mixed += np.uint64(1)
    mixed *= np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    mixed ^= mixed >> np.uint64(29)
    return np.add.reduceat(mixed, at)


def word_keys(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the words of all texts, cut at ASCII blanks, and where each text begins among them; the number of words comes last."""
    joined = np.frombuffer(b" ".join(texts), np.uint8)
    blank = np.concatenate(([True], (joined == 32) | ((joined >= 9) & (joined <= 13)), [True]))
    edges = np.flatnonzero(blank[1:] != blank[:-1])
    starts = np.cumsum([0, *(len(t) + 1 for t in texts)])
    return piece_keys(joined, edges[::2], edges[1::2]), np.searchsorted(edges[::2], starts)


def ragged_take(values: np.ndarray, begins: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``values[begin : begin + length]`` for every pair."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return values[np.arange(total) + np.repeat(begins - (ends - lengths), lengths)]


class PieceCache:
    """What a worker has encoded so far: token ids of each piece, found by its key.

    ``encode`` gets the texts of new pieces and returns their ids end to end and
    the number of ids of each. Beyond ``most`` pieces the cache starts anew,
    which bounds memory and changes no result.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], most: int = 1_000_000):
        self.encode, self.most = encode, most
        self.clear()

    def clear(self) -> None:
        self.keys, self.rows = np.empty(0, np.uint64), np.empty(0, np.int32)
        self.begins, self.lengths, self.ids = np.empty(0, np.int64), np.empty(0, np.int32), [np.empty(0, np.int32)]
        self.size = 0

    def find(self, text: str, points: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Row of every piece in ``begins`` and ``lengths``; pieces not met before are encoded first."""
        keys, first, inverse = np.unique(piece_keys(points, begins, ends), return_index=True, return_inverse=True)
        if len(self.keys) + len(keys) > self.most:
            self.clear()
        at = np.searchsorted(self.keys, keys)
        known = np.zeros(len(keys), bool)
        inside = at < len(self.keys)
        known[inside] = self.keys[at[inside]] == keys[inside]
        if not known.all():
            new = np.flatnonzero(~known)
            pieces = [text[a:b] for a, b in zip(begins[first[new]].tolist(), ends[first[new]].tolist())]
            ids, lengths = self.encode(pieces)
            rows = np.arange(len(new), dtype=np.int32) + len(self.lengths)
            self.begins = np.concatenate((self.begins, self.size + np.cumsum(lengths) - lengths))
            self.lengths = np.concatenate((self.lengths, lengths.astype(np.int32)))
            self.ids.append(ids)
            self.size += len(ids)
            self.keys = np.insert(self.keys, at[new], keys[new])
            self.rows = np.insert(self.rows, at[new], rows)
            at = np.searchsorted(self.keys, keys)
        return self.rows[at][inverse]

    def take(self, rows: np.ndarray) -> np.ndarray:
        """The ids of the pieces in ``rows``, end to end."""
        if len(self.ids) > 1:
            self.ids = [np.concatenate(self.ids)]
        return ragged_take(self.ids[0], self.begins[rows], self.lengths[rows])
