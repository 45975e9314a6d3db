"""Nearest neighbours by inner product, with multi-index hashing of learned binary codes.

A rotation learned on a sample turns each vector into a code of up to 64 bits. The
code is cut into substrings, each with its own index. If two codes differ in at most
``r`` bits, some substring differs in at most ``r / substrings`` bits; so probing
every index within that smaller radius finds all codes within ``r``. The vectors
found are then ranked by their true inner products.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloader.llm.storage import stored

SUBSTRINGS = 4
SAMPLE = 10_000
CHUNK_ROWS = 1 << 13
QUERY_ROWS = 1 << 11
QUERIES_TOGETHER = 128


@dataclass
class Codes:
    """A learned rotation, and the radius within which nearly all true neighbours of the sample lay."""

    mean: np.ndarray
    rotation: np.ndarray
    radius: int

    @staticmethod
    def learn(sample: np.ndarray, neighbours: int, share: float = 0.99, rounds: int = 30) -> Codes:
        mean = sample.mean(0)
        centred = sample - mean
        _, directions = np.linalg.eigh(centred.T @ centred)
        directions = directions[:, ::-1][:, :64]
        projected = centred @ directions
        bits = directions.shape[1]
        rotation = np.linalg.qr(np.random.default_rng(0).normal(size=(bits, bits)))[0]
        for _ in range(rounds):
            left, _, right = np.linalg.svd(np.where(projected @ rotation > 0, 1.0, -1.0).T @ projected)
            rotation = (left @ right).T
        found = Codes(mean, directions @ rotation, bits)
        codes, tested = found.encode(sample), np.arange(0, len(sample), max(1, len(sample) // 250))
        scores = sample[tested] @ sample.T
        scores[np.arange(len(tested)), tested] = -np.inf
        near = np.argsort(-scores, axis=1)[:, : min(neighbours, len(sample) - 1)]
        apart = np.bitwise_count(codes[tested][:, None] ^ codes[near])
        found.radius = int(np.ceil(np.quantile(apart, share))) if apart.size else bits
        return found

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        bits = np.packbits((vectors - self.mean) @ self.rotation > 0, axis=1, bitorder="little")
        return np.pad(bits, ((0, 0), (0, 8 - bits.shape[1]))).view("<u8").ravel()


class SubstringIndex:
    """The codes of a chunk of rows, indexed by each 16-bit substring."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        parts = codes.view("<u2").reshape(-1, SUBSTRINGS)
        self.tables = [np.unique(parts[:, k], return_inverse=True) for k in range(SUBSTRINGS)]

    def within(self, codes: np.ndarray, radius: int, least: int) -> np.ndarray:
        """For each query code, a mask of the rows within ``radius`` bits; where these are fewer than ``least``, of its nearest ``least`` rows and ties."""
        parts = codes.view("<u2").reshape(-1, SUBSTRINGS)
        probed = np.zeros((len(codes), len(self.codes)), bool)
        for k, (buckets, row_bucket) in enumerate(self.tables):
            # The ball around a substring holds more values than there are buckets, so the buckets are tested, not the values listed.
            probed |= (np.bitwise_count(parts[:, k, None] ^ buckets) <= radius // SUBSTRINGS)[:, row_bucket]
        apart = np.bitwise_count(codes[:, None] ^ self.codes)
        found = probed & (apart <= radius)
        few = np.flatnonzero(found.sum(1) < least)
        if len(few):
            least = min(least, len(self.codes))
            found[few] = apart[few] <= np.partition(apart[few], least - 1, axis=1)[:, least - 1 : least]
        return found


def _search(codes: Codes, ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> pd.DataFrame:
    """The ``k`` best rows of one chunk for each query, its own row left out."""
    index, out = SubstringIndex(codes.encode(vectors)), []
    for begin in range(0, len(queries), QUERIES_TOGETHER):
        part, own = queries[begin : begin + QUERIES_TOGETHER], query_ids[begin : begin + QUERIES_TOGETHER]
        rough = np.where(index.within(codes.encode(part), codes.radius, k + 1), part @ vectors.T, -np.inf)
        rough[own[:, None] == ids] = -np.inf
        cut = np.partition(rough, max(len(ids) - k, 0), axis=1)[:, max(len(ids) - k, 0)]
        # A little below the cut, since rounding may differ between rows of the product.
        query, row = np.nonzero((rough >= (cut - 1e-9 * np.abs(np.nan_to_num(cut, neginf=0)))[:, None]) & (rough > -np.inf))
        # Summed the same way for every row, so that equal vectors have equal scores.
        score = np.einsum("ij,ij->i", part[query], vectors[row])
        order = np.lexsort((ids[row], -score, query))
        query, row, score = query[order], row[order], score[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        best = place < k
        out.append(pd.DataFrame({"query_id": own[query[best]], "vec_id": ids[row[best]], "score": score[best]}))
    return pd.concat(out, ignore_index=True)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest ``vectors`` of each of the ``queries`` by inner product: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Rows with the query's own id are no candidates. Ties go to the smaller id. Vectors that
    are null, zero, not finite, without id, or of another length than most take no part. The
    rotation is learned on at most ``SAMPLE`` rows, the ones with the smallest hash; all rows
    are indexed. Chunks of rows meet blocks of queries in tasks of bounded size.
    """
    spark = vectors.sparkSession
    value = F.col("vector")

    def usable(rows: DataFrame) -> DataFrame:
        rows = rows.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector")).where("id is not null")
        sound = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(value, lambda x: x != 0)
        return rows.where(F.coalesce(sound, F.lit(False)))

    rows = stored(usable(vectors), "vectors")
    sizes = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    schema = "query_id long, vec_id long, score double"
    if sizes is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows, asked = rows.where(F.size("vector") == sizes["size"]), usable(queries).where(F.size("vector") == sizes["size"]).distinct()
    total = sizes["count"]
    ranked = rows.withColumn("hash", F.xxhash64("id", "vector")).where(F.col("hash") / float(1 << 64) + 0.5 <= min(1.0, 2 * SAMPLE / total))
    sample = np.array([r.vector for r in ranked.orderBy("hash").limit(SAMPLE).select("vector").collect()])
    codes = spark.sparkContext.broadcast(Codes.learn(sample, k))
    chunks, blocks = -(-total // CHUNK_ROWS), -(-asked.count() // QUERY_ROWS) or 1

    def copies(df: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        each = F.explode(F.sequence(F.lit(0), F.lit(n_other - 1))).alias(other)
        return df.select("id", "vector", F.pmod(F.xxhash64("id", "vector"), F.lit(n_own)).cast("int").alias(own), each)

    def search(base: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        if not len(base) or not len(wanted):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return _search(codes.value, base["id"].to_numpy(), np.stack(base["vector"]), wanted["id"].to_numpy(), np.stack(wanted["vector"]), k)

    keys = ["chunk", "block"]
    base = copies(rows, "chunk", chunks, "block", blocks).groupBy(*keys)
    found = base.cogroup(copies(asked, "block", blocks, "chunk", chunks).groupBy(*keys)).applyInPandas(search, schema)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
