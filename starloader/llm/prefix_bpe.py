"""Byte-level BPE by dynamic programming over prefixes.

The BPE encoding of a byte string is the only split into tokens in which every
two neighbours would also stay apart on their own. So each prefix has exactly one
valid last token, and a table of these holds the encodings of all prefixes: bytes
appended later extend the table, and after an edit only the entries from there to
the next stable stretch change.
"""

from __future__ import annotations

import base64
import hashlib
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloader.llm import arrays

NEVER = 1 << 40
REMEMBERED_PAIRS = 1 << 18


class PrefixEncoder:
    """Encodes byte strings with the ranks of a vocabulary file (base64 token and rank on each line)."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.longest = max(map(len, self.ranks))
        self.reach: dict[bytes, int] = {}  # the longest token with each two-byte ending
        for token in self.ranks:
            self.reach[token[-2:]] = max(len(token), self.reach.get(token[-2:], 1))
        self._parts: dict[bytes, tuple[bytes, bytes]] = {}
        self._edges: dict[tuple[int, int], list[tuple[bytes, int]]] = {}
        self._apart: dict[int, bool] = {}
        self.cache = arrays.PieceCache(self._encode)
        size = max(self.tokens) + 1
        self.widths = np.array([len(self.tokens.get(i, b"")) for i in range(size)], np.int64)
        self.begins = np.cumsum(self.widths) - self.widths
        self.bytes = np.frombuffer(b"".join(self.tokens.get(i, b"") for i in range(size)), np.uint8)

    def parts(self, token: bytes) -> tuple[bytes, bytes]:
        """The two tokens whose merge makes ``token``."""
        if token not in self._parts:
            pieces = [token[i : i + 1] for i in range(len(token))]
            while len(pieces) > 2:
                ranks = [self.ranks.get(a + b, NEVER) for a, b in zip(pieces, pieces[1:])]
                k = min(range(len(ranks)), key=ranks.__getitem__)
                if ranks[k] == NEVER:
                    raise ValueError(f"no merges lead to the token {token!r}")
                pieces[k : k + 2] = [pieces[k] + pieces[k + 1]]
            self._parts[token] = pieces[0], pieces[1]
        return self._parts[token]

    def edges(self, token: int, side: int) -> list[tuple[bytes, int]]:
        """Tokens that stood at the left (0) or right (1) end while ``token`` was built, and the rank that ended each."""
        key = token, side
        if key not in self._edges:
            part, until = self.tokens[token], NEVER
            found = [(part, until)]
            while len(part) > 1:
                part, until = self.parts(part)[side], self.ranks[part]
                found.append((part, until))
            self._edges[key] = found
        return self._edges[key]

    def apart(self, left: int, right: int) -> bool:
        """Whether the two tokens, written side by side, are encoded as just these two.

        They are not if some merge across the border comes before the merges that
        end its two parts. Of equal merges the left one comes first.
        """
        key = left << 32 | right
        known = self._apart.get(key)
        if known is None:
            get, known = self.ranks.get, True
            for a, until_a in self.edges(left, 1):
                for b, until_b in self.edges(right, 0):
                    rank = get(a + b, NEVER)
                    if rank < until_a and rank <= until_b and rank < NEVER:
                        known = False
            if len(self._apart) >= REMEMBERED_PAIRS:
                self._apart.clear()
            self._apart[key] = known
        return known

    def extend(self, last: list[int], data: bytes, stop: list[int] | None = None) -> list[int]:
        """Continue the table ``last`` (last token of each non-empty prefix of ``data``) to the end of ``data``.

        ``stop`` may hold a former table, aligned to the end of ``data``. Once as
        many entries as the longest token has bytes agree with it, so do the rest.
        """
        get, reach, same = self.ranks.get, self.reach.get, 0
        shift = len(stop) - len(data) if stop else 0
        for end in range(len(last) + 1, len(data) + 1):
            for start in range(max(0, end - reach(data[max(0, end - 2) : end], 1)), end):
                token = get(data[start:end])
                if token is not None and (start == 0 or self.apart(last[start - 1], token)):
                    last.append(token)
                    break
            if stop:
                same = same + 1 if end + shift > 0 and stop[end + shift - 1] == token else 0
                if same >= self.longest:
                    return last + stop[end + shift :]
        return last

    def replace(self, last: list[int], data: bytes, begin: int, end: int, new: bytes) -> tuple[list[int], bytes]:
        """The table and the bytes after ``data[begin:end]`` has been replaced by ``new``."""
        edited = data[:begin] + new + data[end:]
        table = self.extend(last[:begin], data[:begin] + new)
        return self.extend(table, edited, last), edited

    def read(self, last: list[int]) -> list[int]:
        """The tokens of the whole string, followed back from its end."""
        ids, at = [], len(last)
        while at:
            ids.append(last[at - 1])
            at -= len(self.tokens[ids[-1]])
        return ids[::-1]

    def _encode(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids, lengths = [], []
        for piece in pieces:
            data = piece.encode()
            whole = self.ranks.get(data)
            found = [whole] if whole is not None else self.read(self.extend([], data))
            ids += found
            lengths.append(len(found))
        return np.array(ids, np.int32), np.array(lengths, np.int64)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text, every match of the split pattern encoded by itself."""
        out = []
        for a, b in arrays.slices(texts):
            starts, text = arrays.text_starts(texts[a:b]), "".join(texts[a:b])
            points = arrays.code_points(text)
            begins, ends = arrays.byte_level_pieces(points, starts)
            rows = self.cache.find(text, points, begins, ends)
            edges = np.concatenate(([0], np.cumsum(self.cache.lengths[rows])))[np.searchsorted(begins, starts)]
            ids = self.cache.take(rows)
            out += [ids[i:j] for i, j in zip(edges[:-1].tolist(), edges[1:].tolist())]
        return out

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that the tokens stand for."""
        return arrays.ragged_take(self.bytes, self.begins[ids], self.widths[ids]).tobytes()


@cache
def _encoder(path: str) -> PrefixEncoder:
    return PrefixEncoder(path)


def encode(text: Column, ranks: str) -> Column:
    """Token ids of each text as an array of int; null and empty texts have none."""

    @F.pandas_udf("array<int>")
    def tokens(texts: pd.Series) -> pd.Series:
        return pd.Series(_encoder(ranks).encode(texts.fillna("").tolist()), dtype=object)

    return tokens(text)


def decode(tokens: Column, ranks: str) -> Column:
    """The bytes of each array of token ids."""

    @F.pandas_udf("binary")
    def text(ids: pd.Series) -> pd.Series:
        return pd.Series([_encoder(ranks).decode(np.asarray(x, np.int64)) for x in ids], dtype=object)

    return text(tokens)


def encoded_documents(docs: DataFrame, ranks: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``tokens`` of every row; a null text counts as empty, other columns are left out."""
    return docs.select(F.col(id_col).alias("doc_id"), encode(F.col(text_col), ranks).alias("tokens"))


def encoding_digests(encoded: DataFrame, ranks: str) -> DataFrame:
    """Number of tokens, and SHA-256 of the ids (32-bit little-endian) and of the decoded bytes."""

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digest(tokens: pd.Series) -> pd.DataFrame:
        rows = [
            (len(ids), hashlib.sha256(np.asarray(ids, "<u4").tobytes()).hexdigest(), hashlib.sha256(_encoder(ranks).decode(np.asarray(ids, np.int64))).hexdigest())
            for ids in tokens
        ]
        return pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return encoded.select("doc_id", digest("tokens").alias("digest")).select("doc_id", "digest.*")
