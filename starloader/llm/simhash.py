"""Near-duplicate documents by SimHash, with a self-join of the binary trie of fingerprints.

Two fingerprints at most 3 bits apart agree in one of four 16-bit blocks. So every
fingerprint enters four tries, each rotated to begin with another block, and a
task walks the nodes below a shared block in pairs: it adds up the bits in which
their paths differ and leaves a pair once these exceed the budget. A block with
very many fingerprints is dealt out as pairs of deeper nodes.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloader.llm.components import connected_components
from starloader.llm.storage import stored

NODE_SIZE = 1 << 15
FRONTIER = 1 << 20


def fingerprint_of(text: str, words: int = 3) -> int:
    """The 64-bit SimHash of a text's lower-cased shingles; 0 without words."""
    found = text.encode().lower().split()  # bytes: only A-Z change, only ASCII blanks split
    if not found:
        return 0
    shingles = map(b" ".join, zip(*(found[k:] for k in range(words)))) if len(found) >= words else [b" ".join(found)]
    hashes = np.array([xxhash.xxh64_intdigest(s, 42) for s in shingles], "<u8")
    bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64)
    set_bits = 2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)
    return int(np.packbits(set_bits, bitorder="little").view("<i8")[0])


def fingerprint(text: Column, words: int = 3) -> Column:
    """SimHash of each text as a signed long; null counts as empty."""

    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint_of(t, words) for t in texts.fillna("")], dtype="int64")

    return hashed(text)


class _Labels:
    """Labels of sorted leaves; linked leaves share one. ``changes`` tells whether a range of leaves has a single label."""

    def __init__(self, size: int):
        self.of = np.arange(size)
        self._count()

    def _count(self) -> None:
        self.changes = np.concatenate(([0], np.cumsum(self.of[1:] != self.of[:-1])))

    def link(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge the labels of each pair; returns the pairs that joined two labels."""
        root: dict[int, int] = {}

        def find(x: int) -> int:
            path = []
            while x in root:
                path.append(x)
                x = root[x]
            root.update(dict.fromkeys(path, x))
            return x

        pairs, first = np.unique(np.stack((self.of[left], self.of[right])), axis=1, return_index=True)
        used = []
        for a, b, k in zip(*pairs.tolist(), first.tolist()):
            a, b = find(a), find(b)
            if a != b:
                root[max(a, b)] = min(a, b)
                used.append(k)
        if root:
            own = np.array([[x, find(x)] for x in list(root)])
            table = np.arange(len(self.of))
            table[own[:, 0]] = own[:, 1]
            self.of = table[self.of]
            self._count()
        return np.array(used, np.int64)

    def joined(self, a: np.ndarray, b: np.ndarray, c: np.ndarray, d: np.ndarray) -> np.ndarray:
        """Whether all leaves of ranges [a, b) and [c, d) have one and the same label."""
        same = self.of[a] == self.of[c]
        return same & (self.changes[a] == self.changes[b - 1]) & (self.changes[c] == self.changes[d - 1])


def trie_links(codes: np.ndarray, pairs: np.ndarray, depth: int, budget: int) -> list[tuple[int, int]]:
    """Links between sorted, distinct ``codes`` (unsigned) that connect all that are within ``budget`` bits.

    ``pairs`` has a row [a, b, c, d, differing bits] for each pair of nodes to start
    from, as ranges [a, b) and [c, d) of codes whose first ``depth`` bits are equal
    within the range; a node is paired with itself to search below it. A node pair
    whose leaves are all connected already is left out, so a dense group costs few links.
    """
    labels, links, stack = _Labels(len(codes)), [], [(depth, pairs)]

    def settle(left: np.ndarray, right: np.ndarray) -> None:
        close = np.bitwise_count(codes[left] ^ codes[right]) <= budget
        left, right = left[close], right[close]
        if len(left):
            used = labels.link(left, right)
            links.extend(zip(left[used].tolist(), right[used].tolist()))

    inside = pairs[pairs[:, 0] == pairs[:, 2]]
    paired = np.zeros(len(codes) + 1, np.int64)
    np.add.at(paired, inside[:, 0], 1)
    np.add.at(paired, inside[:, 1], -1)
    neighbours = np.flatnonzero((np.cumsum(paired)[:-1] > 0)[:-1] & (codes[1:] >> np.uint64(64 - depth) == codes[:-1] >> np.uint64(64 - depth))) if len(codes) > 1 else np.empty(0, np.int64)
    settle(neighbours, neighbours + 1)
    while stack:
        depth, pairs = stack.pop()
        if len(pairs) > FRONTIER:
            half = len(pairs) // 2
            stack += [(depth, pairs[half:]), (depth, pairs[:half])]
            continue
        a, b, c, d, bits = pairs.T
        own = a == c
        keep = ~labels.joined(a, b, c, d)
        leaves = keep & (b - a == 1) & (d - c == 1)
        settle(a[leaves & ~own], c[leaves & ~own])
        pairs, own = pairs[keep & ~leaves], own[keep & ~leaves]
        if not len(pairs) or depth == 64:
            continue
        a, b, c, d, bits = pairs.T
        ones = np.concatenate(([0], np.cumsum((codes >> np.uint64(63 - depth)) & np.uint64(1), dtype=np.int64)))
        middle, other = b - (ones[b] - ones[a]), d - (ones[d] - ones[c])
        found = [
            np.stack((a, middle, c, other, bits), 1),
            np.stack((middle, b, other, d, bits), 1),
            np.stack((a, middle, other, d, bits + 1), 1),
            np.stack((middle, b, c, other, bits + 1), 1)[~own],
        ]
        pairs = np.concatenate(found)
        stack.append((depth + 1, pairs[(pairs[:, 0] < pairs[:, 1]) & (pairs[:, 2] < pairs[:, 3]) & (pairs[:, 4] <= budget)]))
    return links


def _masks(levels: int, budget: int) -> list[int]:
    return [sum(1 << k for k in chosen) for n in range(budget + 1) for chosen in combinations(range(levels), n)]


def fingerprint_links(codes: DataFrame, budget: int = 3) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct ``fingerprint`` values within ``budget`` bits."""
    blocks = budget + 1
    width = 64 // blocks
    value = F.col("fingerprint")
    rotated = [F.struct(F.lit(k).alias("turn"), (F.shiftleft(value, k * width).bitwiseOR(F.shiftrightunsigned(value, 64 - k * width)) if k else value).alias("code")) for k in range(blocks)]
    spread = codes.select(F.explode(F.array(*rotated)).alias("x")).select("x.*").withColumn("block", F.shiftrightunsigned("code", 64 - width))
    full = stored(spread.groupBy("turn", "block").count().where(F.col("count") > NODE_SIZE), "full-blocks")
    # The more fingerprints a block has, the more levels below it are dealt out.
    deeper = F.least(F.ceil(F.log2(F.col("count") / NODE_SIZE)) + 2, F.lit(12))
    levels = F.when(F.col("count").isNull(), 0).otherwise(deeper).cast("int")
    table = {n: _masks(n, budget) for n in range(13)}
    dealt = spread.join(full, ["turn", "block"], "left").withColumn("levels", levels)
    masks = F.lit(None).cast("array<int>")
    for n, own in table.items():
        masks = F.when(F.col("levels") == n, F.lit(own if n else [0]).cast("array<int>")).otherwise(masks)
    dealt = dealt.withColumn("mask", F.explode(F.when(F.col("levels") == 0, F.array(F.lit(0))).otherwise(masks)))
    node = F.shiftrightunsigned(F.shiftleft("code", width), 1).cast("long")
    below = F.when(F.col("levels") == 0, F.lit(0).cast("long")).otherwise(F.expr("shiftrightunsigned(below, 63 - levels)"))
    dealt = dealt.withColumn("below", node).withColumn("below", below).withColumn("other", F.col("below").bitwiseXOR(F.col("mask").cast("long")))
    dealt = dealt.select("turn", "block", "levels", F.least("below", "other").alias("low"), F.greatest("below", "other").alias("high"), "code")

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat(frames, ignore_index=True) if (frames := list(frames)) else pd.DataFrame()
        if not len(rows):
            return
        for (turn, levels), part in rows.groupby(["turn", "levels"]):
            groups = [part] if levels == 0 else [g for _, g in part.groupby(["block", "low", "high"])]
            for group in groups:
                codes = np.sort(group["code"].to_numpy().astype(np.uint64))
                depth = width + levels
                heads = codes >> np.uint64(64 - depth)
                edges = np.flatnonzero(np.concatenate(([True], heads[1:] != heads[:-1], [True])))
                if levels and group["low"].iloc[0] != group["high"].iloc[0]:
                    if len(edges) < 3:
                        continue
                    differ = int(group["low"].iloc[0] ^ group["high"].iloc[0]).bit_count()
                    pairs = np.array([[edges[0], edges[1], edges[1], edges[2], differ]])
                else:
                    a, b = edges[:-1], edges[1:]
                    pairs = np.stack((a, b, a, b, np.zeros_like(a)), 1)[b - a > 1]
                if len(pairs):
                    found = np.array(trie_links(codes, pairs, depth, budget), np.int64).reshape(-1, 2)
                    ends, back = codes[found], np.uint64(turn * width)
                    if turn:
                        ends = ends >> back | ends << np.uint64(64) - back
                    yield pd.DataFrame(ends.astype(np.int64), columns=["a", "b"])

    keys = ["turn", "block", "low", "high"]
    return dealt.repartition(*keys).mapInPandas(search, "a long, b long")


def near_duplicates(docs: DataFrame, words: int = 3, bits: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every row.

    Documents whose fingerprints differ in at most ``bits`` bits are linked; the
    component is named by the smallest id reachable. Null and wordless texts have
    fingerprint zero and link like any other. Null ids stay in the result and are
    never chosen as a component's name unless it has no other.
    """
    rows = stored(docs.select(F.col(id_col).alias("doc_id"), fingerprint(F.col(text_col), words).alias("fingerprint")), "fingerprints")
    codes = stored(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    roots = connected_components(fingerprint_links(codes, bits)).select(F.col("node").alias("fingerprint"), "root")
    linked = stored(codes.join(roots, "fingerprint"), "linked-fingerprints")
    named = linked.join(linked.groupBy("root").agg(F.min("first").alias("smallest")), "root").select("fingerprint", "smallest")
    names = codes.join(named, "fingerprint", "left").select("fingerprint", F.coalesce("smallest", "first").alias("component_id"))
    return rows.join(names, "fingerprint").select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
