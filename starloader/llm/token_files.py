"""Tokenized text in the Arrow file format: equal-length sequences with random access.

Each file holds record batches of two fixed-size-list columns, token ids and a
mask that is false on padding. Mapped into memory, sequence ``i`` is a slice of a
batch, without copying or parsing. An index file beside it says where each
document begins.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starloader.llm import arrays, storage

SEQUENCES_PER_BATCH = 256
INDEX = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64())])
MANIFEST = "part int, sequences string, documents string, n_tokens long"


class LibraryEncoder:
    """The tokenizers library, asked once for each different piece of text."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.cache = arrays.PieceCache(self._encode)

    def _encode(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [x.ids for x in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter((i for ids in found for i in ids), np.int32, int(lengths.sum())), lengths

    def encode(self, texts: list[str], end: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, each followed by ``end``, and their numbers."""
        ids, counts = [], []
        for a, b in arrays.slices(texts):
            part = texts[a:b]
            whole = {i: self.tokenizer.encode(t, add_special_tokens=False).ids for i, t in enumerate(part) if any(s in t for s in self.special)}
            part = ["" if i in whole else t for i, t in enumerate(part)]
            starts, text = arrays.text_starts(part), "".join(part)
            points = arrays.code_points(text)
            begins, ends = arrays.byte_level_pieces(points, starts)
            rows = self.cache.find(text, points, begins, ends)
            edges = np.concatenate(([0], np.cumsum(self.cache.lengths[rows])))[np.searchsorted(begins, starts)]
            found, at = self.cache.take(rows), edges[1:]
            if whole:
                extra = [(edges[i], x) for i, own in whole.items() for x in own]
                found = np.insert(found, [k for k, _ in extra], [x for _, x in extra])
                at = at + np.cumsum([len(whole.get(i, ())) for i in range(len(part))])
            ids.append(np.insert(found, at, end))
            counts.append(np.diff(np.concatenate(([0], at))) + 1)
        return np.concatenate(ids) if ids else np.empty(0, np.int32), np.concatenate(counts) if counts else np.empty(0, np.int64)

    @property
    def id_type(self) -> pa.DataType:
        return pa.uint16() if self.tokenizer.get_vocab_size() <= 1 << 16 else pa.uint32()


@cache
def _encoder(path: str) -> LibraryEncoder:
    return LibraryEncoder(path)


def _batch(ids: np.ndarray, mask: np.ndarray, schema: pa.Schema, length: int) -> pa.RecordBatch:
    columns = [pa.FixedSizeListArray.from_arrays(pa.array(x, schema.field(k).type.value_type), length) for k, x in enumerate((ids, mask))]
    return pa.RecordBatch.from_arrays(columns, schema=schema)


def write_token_files(docs: DataFrame, tokenizer: str, end: int = 2, length: int = 2048, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text, append ``end`` to each, and write the ids in ascending document order.

    Returns one row for each file pair: ``part`` (the order of the files), the paths of
    ``sequences`` and ``documents``, and ``n_tokens``. Null texts count as empty, null
    ids come first, rows with equal ids are ordered by text. An empty input gives no files.
    """
    spark = docs.sparkSession
    folder = storage.shared_folder(spark, "tokens")

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        context, encoder = TaskContext.get(), _encoder(tokenizer)
        part, attempt = context.partitionId(), context.taskAttemptId()
        schema = pa.schema([("input_ids", pa.list_(encoder.id_type, length)), ("mask", pa.list_(pa.bool_(), length))])
        names = [f"{folder}/{kind}-{part:06d}.arrow" for kind in ("sequences", "documents")]
        files, total, rest = [], 0, np.empty(0, np.int32)
        size = SEQUENCES_PER_BATCH * length
        for frame in frames:
            if not len(frame):
                continue
            if not files:
                files = [storage.NewFile(name, attempt) for name in names]
                sequences, documents = (pa.ipc.new_file(f.stream, s) for f, s in zip(files, (schema, INDEX)))
            ids, counts = encoder.encode(frame["text"].fillna("").tolist(), end)
            documents.write_batch(pa.RecordBatch.from_arrays([pa.array(frame["doc_id"], pa.int64(), from_pandas=True), total + np.cumsum(counts) - counts, counts], schema=INDEX))
            total += len(ids)
            rest = np.concatenate((rest, ids))
            whole = len(rest) // size * size
            for begin in range(0, whole, size):
                sequences.write_batch(_batch(rest[begin : begin + size], np.ones(size, bool), schema, length))
            rest = rest[whole:]
        if files:
            padded = -(-len(rest) // length) * length
            if padded:
                sequences.write_batch(_batch(np.pad(rest, (0, padded - len(rest))), np.arange(padded) < len(rest), schema, length))
            for writer, file in zip((sequences, documents), files):
                writer.close()
                file.close()
            yield pd.DataFrame({"part": [part], "sequences": names[:1], "documents": names[1:], "n_tokens": [total]})

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    files = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text").mapInPandas(write, MANIFEST)
    return storage.stored(files, "token-files")


def document_tokens(files: DataFrame) -> DataFrame:
    """Read the files back: where each document starts among all tokens, its length, and a CRC-32 of its ids.

    The checksum is over the ids as 32-bit little-endian integers. One task reads one file.
    """
    spark = files.sparkSession
    listed = files.orderBy("part").collect()  # one row for each file
    starts = np.cumsum([0, *(row.n_tokens for row in listed)]).tolist()
    placed = [(int(start), row.sequences, row.documents) for start, row in zip(starts, listed)]

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for offset, sequences, documents in frame.itertuples(index=False):
                tokens = pa.ipc.open_file(storage.open_for_reading(sequences))
                index = pa.ipc.open_file(storage.open_for_reading(documents))
                held, values, begin = -1, np.empty(0, np.int32), 0
                for k in range(index.num_record_batches):
                    table = index.get_batch(k).to_pandas(types_mapper={pa.int64(): pd.Int64Dtype()}.get)
                    sums = []
                    for start, count in zip(table["start"].tolist(), table["n_tokens"].tolist()):
                        crc = 0
                        while count:
                            if start >= begin + len(values):
                                held, begin = held + 1, begin + len(values)
                                values = tokens.get_batch(held).column(0).values.to_numpy(zero_copy_only=True)
                                continue
                            own = values[start - begin : start - begin + count]
                            crc = zlib.crc32(own.astype("<u4"), crc)
                            start, count = start + len(own), count - len(own)
                        sums.append(crc)
                    yield pd.DataFrame({"doc_id": table["doc_id"], "start": table["start"] + offset, "n_tokens": table["n_tokens"], "ids_crc32": sums})

    parts = spark.createDataFrame(placed, "start long, sequences string, documents string").repartition(max(1, len(placed)))
    return parts.mapInPandas(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
