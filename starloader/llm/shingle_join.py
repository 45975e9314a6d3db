"""Documents that share most of their word sequences: a Jaccard join of shingle sets.

The shingles of all texts are put in several global orders, rare ones first. If two sets
are similar enough, the beginnings of both, their prefixes, have a shingle in common in
every one of these orders. So only sets that meet in the prefixes of all orders are
compared. Most texts have so many shingles of their own that nothing else is in a prefix,
and meet no other.

Documents with equal sets count as one from the start. In a prefix shingle that many sets
have, all are first compared with one of them; only sets that are then still apart meet
each other. This leaves out no link between groups, and a large group of near copies does
not cost a comparison for each pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloader.llm import arrays
from starloader.llm.components import connected_components
from starloader.llm.storage import stored

#: Each order sorts by the number of sets with a shingle, in steps of this power of two (0: the number itself), then by a hash.
ORDERS = (0.0, 1.0, 3.0)
#: Rounds in which the sets with a common prefix shingle are compared with one of them.
ROUNDS = 2
#: Shingles that one task counts, and that a task holds before it passes them on.
COUNTED, HELD = 1 << 21, 1 << 20
#: A shingle is known by so many bits of its hash, besides those that tell who counts it.
BITS = 40
#: A shingle in so many of ``CHUNK`` documents in a row is looked at for being common everywhere.
COMMON, CHUNK = 8, 4096
#: Pairs of sets are compared in cells that hold two groups of about this many sets of as many shingles; more sets if they are smaller.
CELL = 512
#: Shingles in a block of sets that are compared with each other; a set counts as ``CELL`` at least.
BLOCK = 1 << 20


class ShingleSets:
    """The different shingles of each text, as sorted hashes end to end. A text with fewer words than a shingle is one shingle."""

    def __init__(self, texts: list[str], words: int):
        keys, starts = arrays.word_keys([t.encode().lower() for t in texts])
        sizes = np.diff(starts)
        text = np.repeat(np.arange(len(texts), dtype=np.min_scalar_type(len(texts))), sizes)
        whole = np.flatnonzero(text[words - 1 :] == text[: max(len(text) - words + 1, 0)])
        short = np.flatnonzero((sizes > 0) & (sizes < words))
        hashes = np.zeros(max(len(keys) - words + 1, 0), np.uint64)
        few = np.zeros(len(short), np.uint64)
        for k in range(words):
            own = sizes[short] > k
            for mixed, word in (hashes, keys[k : k + len(hashes)]), (few, np.where(own, keys[np.where(own, starts[short] + k, 0)], np.uint64(k)) if len(short) else few):
                mixed ^= word
                mixed *= np.uint64(0xD6E8FEB86659FD93)
                mixed ^= mixed >> np.uint64(32)
        hashes, text = np.concatenate((hashes[whole], few)), np.concatenate((text[whole], short.astype(text.dtype)))
        # Sorted by text, then hash: numpy sorts small numbers much faster than pairs.
        order = np.argsort(hashes)
        order = order[np.argsort(text[order], kind="stable")]
        hashes, text = hashes[order], text[order]
        new = np.concatenate(([True], (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1]))) if len(text) else np.empty(0, bool)
        self.hashes, self.text = hashes[new], text[new]
        self.starts = np.searchsorted(self.text, np.arange(len(texts) + 1))
        self.sizes = np.diff(self.starts)
        # A number for the whole set: equal sets have equal ones. Texts without words have 0.
        mixed = (self.hashes ^ self.hashes >> np.uint64(29)) * np.uint64(0x9E3779B97F4A7C15)
        sums = np.concatenate(([np.uint64(0)], np.cumsum(mixed ^ mixed >> np.uint64(32), dtype=np.uint64)))
        self.nodes = (sums[self.starts[1:]] - sums[self.starts[:-1]]).view(np.int64)


def _gathered(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The same rows in frames of at least ``SLICE_CHARS`` characters: short texts are too few in a frame to be worth its overhead."""
    held, size = [], 0
    for frame in frames:
        held.append(frame)
        size += int(frame["text"].str.len().sum())
        if size >= arrays.SLICE_CHARS:
            yield pd.concat(held, ignore_index=True)
            held, size = [], 0
    if held:
        yield pd.concat(held, ignore_index=True)


def _signatures(rows: DataFrame, words: int) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``node``, the number of its set, of every row; rows without a node list common shingles."""

    def sign(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, documents = [], 0
        for frame in _gathered(frames):
            texts = frame["text"].tolist()
            for a, b in arrays.slices(texts):
                sets = ShingleSets(texts[a:b], words)
                own = frame.iloc[a:b]
                yield pd.DataFrame({"doc_id": own["doc_id"].astype("Int64"), "n_shingles": sets.sizes, "node": pd.array(sets.nodes, "Int64"), "common": None, "holders": None})
                held.append(sets.hashes)
                documents += b - a
                if documents >= CHUNK or sum(map(len, held)) > 2 * HELD:
                    yield common(held)
                    held, documents = [], 0
        if held:
            yield common(held)

    def common(held: list[np.ndarray]) -> pd.DataFrame:
        hashes, counts = np.unique(np.concatenate(held), return_counts=True)
        many = counts >= COMMON
        return pd.DataFrame({"doc_id": pd.array([None], "Int64"), "n_shingles": [0], "node": pd.array([None], "Int64"), "common": [hashes[many].view(np.int64)], "holders": [counts[many]]})

    return stored(rows.mapInPandas(sign, "doc_id long, n_shingles long, node long, common array<long>, holders array<long>"), "set-signatures")


def _runs(*columns: np.ndarray) -> np.ndarray:
    """Where a new combination of values begins, and the end."""
    change = reduce(np.logical_or, (c[1:] != c[:-1] for c in columns))
    return np.flatnonzero(np.concatenate(([True], change, [True]))) if len(columns[0]) else np.zeros(1, np.int64)


def _packed(part: np.ndarray, node: np.ndarray, *values: np.ndarray) -> Iterator[pd.DataFrame]:
    """A row for each part: its nodes, how often each follows itself, and its piece of the other columns."""
    low = part.min(initial=0)
    order = np.argsort((part - low).astype(np.min_scalar_type(int(part.max(initial=0) - low))), kind="stable")
    part, node, values = part[order], node[order], [v[order] for v in values]
    edges, runs = _runs(part), _runs(part, node)
    times = -(-np.diff(runs) // 255)  # a byte counts up to 255
    last = np.cumsum(times)
    length = np.full(last[-1] if len(last) else 0, 255, np.uint8)
    length[last - 1] = np.diff(runs) - 255 * (times - 1)
    node, at = np.repeat(node[runs[:-1]], times), np.concatenate(([0], last))[np.searchsorted(runs, edges)]
    data = [[node[c:d].tobytes(), length[c:d].tobytes(), *(v[a:b].tobytes() for v in values)] for a, b, c, d in zip(edges[:-1], edges[1:], at[:-1], at[1:])]
    if data:
        yield pd.DataFrame({"part": part[edges[:-1]].astype(np.int64), "data": data})


def _shared_shingles(texts: DataFrame, bits: int, common: pd.DataFrame, words: int) -> DataFrame:
    """Node, shingle and ``df`` for every shingle of a set that another set has too, packed by the last ``bits`` bits of the node.

    A shingle is known by the first bits of its hash; ``df`` is how many sets have it. The
    tasks that count get the shingles by ranges of these numbers. Common shingles, given with
    their numbers of documents, are not counted again but dealt out, so that none fills a task.
    """
    rest, mask = np.uint64(64 - BITS - bits), (1 << bits) - 1
    known = common.assign(shingle=common["hash"].to_numpy(np.int64).view(np.uint64) >> rest).groupby("shingle")["holders"].sum()
    shared = texts.sparkSession.sparkContext.broadcast((known.index.to_numpy(np.uint64), known.to_numpy(np.int64)))

    def deal(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keys, counts = shared.value
        held, size = [], 0

        def flush() -> Iterator[pd.DataFrame]:
            nodes, sizes, shingle = (np.concatenate(x) for x in zip(*held))
            held.clear()
            # Copies of a text within the batch go once.
            first = np.unique(nodes, return_index=True)[1]
            shingle = arrays.ragged_take(shingle, (np.cumsum(sizes) - sizes)[first], sizes[first])
            node = np.repeat(nodes[first], sizes[first])
            if len(keys):
                at = np.minimum(np.searchsorted(keys, shingle), len(keys) - 1)
                often = keys[at] == shingle
                yield from _packed(-1 - (node[often] & mask), node[often], shingle[often], counts[at[often]])
                node, shingle = node[~often], shingle[~often]
            yield from _packed((shingle >> np.uint64(BITS)).astype(np.int64), node, shingle.astype("<u4"), (shingle >> np.uint64(32)).astype(np.uint8))

        for frame in _gathered(frames):
            own = frame["text"].tolist()
            for a, b in arrays.slices(own):
                sets = ShingleSets(own[a:b], words)
                held.append((sets.nodes, sets.sizes, sets.hashes >> rest))
                size += len(sets.hashes)
                if size > HELD:
                    yield from flush()
                    size = 0
        if held:
            yield from flush()

    def count(rows: pd.DataFrame) -> pd.DataFrame:
        part, columns = int(rows["part"].iloc[0]), [b"".join(x) for x in zip(*rows["data"])]
        nodes, ends = np.frombuffer(columns[0], np.int64), np.cumsum(np.frombuffer(columns[1], np.uint8), dtype=np.int64)
        if part < 0:
            node = np.repeat(nodes, np.diff(ends, prepend=0))
            return next(_packed(node & mask, node, np.frombuffer(columns[2], np.int64), np.frombuffer(columns[3], np.int64)))
        shingle = np.frombuffer(columns[2], "<u4") | np.frombuffer(columns[3], np.uint8).astype(np.int64) << 32
        order = np.argsort(shingle)
        shingle = shingle[order]
        same = np.concatenate(([False], shingle[1:] == shingle[:-1], [False]))
        several = same[1:] | same[:-1]
        node, shingle = nodes[np.searchsorted(ends, order[several], side="right")], shingle[several]
        order = np.lexsort((node, shingle))
        node, shingle = node[order], shingle[order]
        first = _runs(shingle, node)[:-1]  # copies from several batches
        node, shingle = node[first], shingle[first]
        df = np.diff(_runs(shingle))
        df = np.repeat(df, df)
        node, shingle, df = node[df > 1], shingle[df > 1] + (part << BITS), df[df > 1]
        order = np.argsort(node)
        return next(_packed(node[order] & mask, node[order], shingle[order], df[order]), pd.DataFrame(columns=["part", "data"], dtype=object))

    schema = "part long, data array<binary>"
    return texts.mapInPandas(deal, schema).groupBy("part").applyInPandas(count, schema)


def _prefixes(shared: DataFrame, sizes: DataFrame, bits: int, percent: int) -> DataFrame:
    """``node``, ``n_shingles``, the shared ``shingles`` and, for each order, those in its prefixes: ``meets`` for comparing it with smaller sets, ``waits`` with larger ones.

    Sets whose prefixes hold only shingles of their own are left out; those come first in every order.
    """
    mask = (1 << bits) - 1

    def arrange(rows: pd.DataFrame, own: pd.DataFrame) -> pd.DataFrame:
        columns = [b"".join(x) for x in zip(*rows["data"])] or [b""] * 4
        node = np.repeat(np.frombuffer(columns[0], np.int64), np.frombuffer(columns[1], np.uint8))
        shingle, df = (np.frombuffer(c, np.int64) for c in columns[2:])
        order = np.lexsort((shingle, node))
        order = order[_runs(node[order], shingle[order])[:-1]]
        node, shingle, df = node[order], shingle[order], df[order]
        own = own.sort_values("node")
        edges = _runs(node)
        begins, size = edges[:-1], np.diff(edges)
        n = own["n_shingles"].to_numpy()[np.searchsorted(own["node"].to_numpy(), node[begins])]
        # Of a similar set that is not larger, and of one that is not smaller, so many shingles must be found in this one.
        # One more is taken because two shingles of a text may have the same number.
        length = {"meets": n - (percent * n + 99) // 100 + 2, "waits": n - (2 * percent * n + 99 + percent) // (100 + percent) + 2}
        keep = np.flatnonzero(n - size < length["meets"])
        begins, last = begins[keep], (begins + size)[keep]
        found = {"node": node[begins], "n_shingles": n[keep], "shingles": pd.Series([shingle[a:b] for a, b in zip(begins, last)], dtype=object)}
        number = np.repeat(np.arange(len(size)), size)
        for k, step in enumerate(ORDERS):
            often = np.ceil(np.log2(df) / step) if step else df
            mixed = (shingle.view(np.uint64) + np.uint64(k + 1)) * np.uint64(0x9E3779B97F4A7C15)
            ordered = shingle[np.lexsort((mixed ^ mixed >> np.uint64(32), often, number))]
            for name, most in length.items():
                ends = np.minimum(begins + np.maximum(most - n + size, 0)[keep], last)
                found[f"{name}{k}"] = pd.Series([ordered[a:b] for a, b in zip(begins, ends)], dtype=object)
        return pd.DataFrame(found)

    lists = ["shingles", *(f"{name}{k}" for k in range(len(ORDERS)) for name in ("meets", "waits"))]
    schema = f"node long, n_shingles long, {', '.join(f'{name} array<long>' for name in lists)}"
    parts = sizes.withColumn("part", F.col("node").bitwiseAND(F.lit(mask).cast("long"))).groupBy("part")
    return stored(shared.groupBy("part").cogroup(parts).applyInPandas(arrange, schema), "prefixes")


def _similar(pairs: DataFrame, prefixes: DataFrame, cells: int, percent: int) -> DataFrame:
    """Those of the ``pairs`` whose sets are similar. Pairs are compared in cells, so that each set is sent to a cell once."""
    cell = [F.pmod(F.xxhash64(c), F.lit(cells)).alias(f"{c}_cell") for c in ("a", "b")]
    pairs = stored(pairs.select("a", "b", *cell), "candidate-pairs")
    wanted = pairs.select(F.col("a_cell").alias("row"), F.col("b_cell").alias("column"), F.explode(F.array("a", "b")).alias("node")).distinct().join(prefixes.select("node", "n_shingles", "shingles"), "node")

    def compare(key: tuple, asked: pd.DataFrame, own: pd.DataFrame) -> pd.DataFrame:
        held, size = dict(zip(own["node"], own["shingles"])), dict(zip(own["node"], own["n_shingles"]))
        near = []
        for a, b in zip(asked["a"], asked["b"]):
            shared = len(np.intersect1d(held[a], held[b], assume_unique=True))
            near.append(100 * shared >= percent * (size[a] + size[b] - shared))
        return asked.loc[np.array(near, bool), ["a", "b"]]

    return stored(pairs.groupBy("a_cell", "b_cell").cogroup(wanted.groupBy("row", "column")).applyInPandas(compare, "a long, b long"), "similar-sets")


def links_within(sets: pd.DataFrame, percent: int) -> list[tuple[int, int]]:
    """Links between sets with different ``root`` and, in a cell of two blocks, different ``block`` that connect all similar ones.

    Only sets that meet in the prefixes of all orders are compared, and none that are connected already.
    """
    n, block = sets["n_shingles"].to_numpy(), sets["block"].to_numpy()
    near = (n[:, None] <= n) & (100 * n[:, None] >= percent * n)
    if (block != block[0]).any():
        near &= block[:, None] != block
    for k in range(len(ORDERS)):
        (waiting, low), (meeting, high) = ((np.concatenate(sets[f"{name}{k}"].tolist()), np.repeat(np.arange(len(sets)), sets[f"{name}{k}"].map(len))) for name in ("waits", "meets"))
        low, high = low[np.argsort(waiting, kind="stable")], high[np.argsort(meeting, kind="stable")]
        waiting, meeting = np.sort(waiting), np.sort(meeting)
        edges, met = _runs(waiting), np.zeros_like(near)
        first, last = (np.searchsorted(meeting, waiting[edges[:-1]], side=side) for side in ("left", "right"))
        for a, b, c, d in zip(edges[:-1], edges[1:], first, last):
            met[low[a:b, None], high[c:d]] = True
        near &= met
    label = np.unique(sets["root"], return_inverse=True)[1]
    sizes = sets["shingles"].map(len).to_numpy()
    number = np.unique(np.concatenate(sets["shingles"].tolist()), return_inverse=True)[1]
    starts, nodes, links = np.cumsum(sizes) - sizes, sets["node"].tolist(), []
    own = np.zeros(number.max(initial=0) + 1, bool)
    for a in np.flatnonzero(near.any(1)).tolist():
        others = np.flatnonzero(near[a] & (label != label[a]))
        if not len(others):
            continue
        mine = number[starts[a] : starts[a] + sizes[a]]
        own[mine] = True
        found = own[arrays.ragged_take(number, starts[others], sizes[others])].astype(np.int64)
        shared = np.add.reduceat(found, np.cumsum(sizes[others]) - sizes[others])
        own[mine] = False
        for b in others[100 * shared >= percent * (n[a] + n[others] - shared)].tolist():
            if label[a] != label[b]:
                links.append((nodes[a], nodes[b]))
                label[label == label[b]] = label[a]
    return links


def _links_apart(left: DataFrame, prefixes: DataFrame, percent: int) -> DataFrame:
    """The links between components. ``left`` has the sets of every prefix shingle whose sets are not all in one.

    Sets that are joined by such shingles, be it over others, form a cluster. Small clusters
    are compared several in a task; large ones are cut into blocks, and every two blocks meet.
    """
    clusters = connected_components(left.select(F.col("node").alias("a"), F.col("one.node").alias("b"))).withColumnRenamed("root", "cluster")
    members = stored(left.select("node", "root", "n_shingles").distinct().join(clusters, "node"), "clustered-sets")
    weight = F.sum(F.greatest("n_shingles", F.lit(CELL)))
    parts = stored(members.groupBy("cluster").agg(F.ceil(weight / BLOCK).cast("int").alias("blocks")), "clusters")
    tasks = -(-(members.agg(weight).first()[0] or 1) // BLOCK)
    block, other = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    rows = members.join(parts, "cluster").withColumn("block", block).withColumn("other", other)
    alone = F.struct(F.pmod(F.xxhash64("cluster"), F.lit(tasks)).alias("cluster"), F.lit(-1).alias("low"), F.lit(-1).alias("high"))
    cell = F.when(F.col("blocks") == 1, alone).otherwise(F.struct(F.col("cluster"), F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")))
    rows = stored(rows.select("node", "root", "block", cell.alias("cell")), "cells").join(prefixes, "node")

    def compare(own: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(links_within(own, percent), columns=["a", "b"], dtype="int64")

    return stored(rows.groupBy("cell").applyInPandas(compare, "a long, b long"), "similar-sets")


def _links(prefixes: DataFrame, percent: int) -> DataFrame:
    """``node`` and ``root``: the components of similar sets, for all sets that have a similar one."""
    cells = max(1, (prefixes.agg(F.sum("n_shingles")).first()[0] or 0) // CELL**2)
    met = stored(prefixes.select("node", "n_shingles", F.explode("meets0").alias("shingle")), "prefix-shingles")
    links, roots = None, None

    def apart(seed: int) -> DataFrame:
        """The sets of each shingle whose sets are not all in one component, and ``one`` of them."""
        rooted = met.withColumn("root", F.col("node")) if roots is None else met.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
        rooted = stored(rooted, "rooted-shingles")
        one = F.min_by(F.struct("node", "n_shingles", "root"), F.xxhash64("node", F.lit(seed))).alias("one")
        mixed = rooted.groupBy("shingle").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.count("*").alias("members"), one).where("low < high")
        if roots is not None:
            mixed = mixed.where("members > 2")  # the first round has compared two sets that are alone with a shingle
        return rooted.join(stored(mixed.select("shingle", "one"), "mixed-shingles"), "shingle")

    for seed in range(ROUNDS):
        close = 100 * F.least("n_shingles", "one.n_shingles") >= percent * F.greatest("n_shingles", "one.n_shingles")
        pairs = apart(seed).where((F.col("root") != F.col("one.root")) & close)
        found = _similar(pairs.select(F.least("node", "one.node").alias("a"), F.greatest("node", "one.node").alias("b")).distinct(), prefixes, cells, percent)
        links = found if links is None else links.unionByName(found)
        roots = stored(connected_components(links), "similar-components")
    return connected_components(links.unionByName(_links_apart(apart(ROUNDS), prefixes, percent)))


def similar_documents(docs: DataFrame, percent: int = 80, words: int = 5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row.

    Two documents are linked if their sets of ``words``-word shingles have a Jaccard similarity
    of ``percent`` per cent or more; words are what ASCII blanks separate, A-Z in lower case. A
    text with fewer words is one shingle. ``component_id`` is the smallest id that links reach.
    Texts that are null or without words have no shingles and no links. Null ids stay in the
    result and name a component only if it has no other; rows that repeat an id count like any other.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), text.alias("text"))
    signed = _signatures(rows, words)
    documents = signed.where("node is not null").drop("common", "holders")
    nodes = stored(documents.where("n_shingles > 0").groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles")), "different-sets")
    n_documents, total = documents.count(), nodes.agg(F.coalesce(F.sum("n_shingles"), F.lit(0))).first()[0]
    # At most CHUNK / COMMON times the mean number of shingles can be as common as this.
    common = signed.where("node is null").select(F.explode(F.arrays_zip("common", "holders")).alias("x")).groupBy(F.col("x.common").alias("hash")).agg(F.sum("x.holders").alias("holders"))
    common = common.where(F.col("holders") >= max(COMMON, n_documents * COMMON / CHUNK / 2)).toPandas()

    bits = max(0, int(np.ceil(np.log2(max(total, 1) / COUNTED))))
    shared = _shared_shingles(rows.select("text"), bits, common, words)
    roots = _links(_prefixes(shared, nodes.select("node", "n_shingles"), bits, percent), percent)
    linked = stored(nodes.select("node", "doc_id").join(roots, "node"), "linked-sets")
    named = linked.join(linked.groupBy("root").agg(F.min("doc_id").alias("smallest")), "root").select("node", "smallest")
    names = stored(nodes.select("node", "doc_id").join(named, "node", "left").select("node", F.coalesce("smallest", "doc_id").alias("component")), "set-components")
    return documents.join(names, "node", "left").select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
