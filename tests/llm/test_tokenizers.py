"""Token counts, ids and token files against the tokenizer libraries, on made-up texts."""

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from starloader.llm import prefix_bpe, token_counts, token_files

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(5)
    parts = [*"  \n\t''stremvld a12.,-½é\x85　xΣİ中!?", " the", " and", "aaa", "<|endoftext|>", "'ll"]
    made = ["".join(draw.choices(parts, k=draw.randrange(40))) for _ in range(400)]
    return [None, "", " ", "a" * 3000, "!" * 700 + " " * 300 + "x", *made, made[0], made[0]]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, i, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens long, tokens string").repartition(4)


def test_counts_equal_the_library(docs, texts):
    library = Tokenizer.from_file(vocabulary("word_bpe_49k.json"))
    got = {r.doc_id: r for r in token_counts.token_counts(docs, vocabulary("word_bpe_49k.json"), limit=20).collect()}
    for i, text in enumerate(texts):
        want = len(library.encode(text or "", add_special_tokens=False).ids)
        assert (got[i].n_tokens, got[i].n_bytes, got[i].over_limit) == (want, len((text or "").encode()), want > 20)


def test_encoding_equals_the_library_and_decodes_to_the_text(docs, texts):
    ranks = vocabulary("byte_bpe_multi_50k.tiktoken")
    encoder = prefix_bpe.PrefixEncoder(ranks)
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=encoder.ranks, special_tokens={})
    encoded = prefix_bpe.encoded_documents(docs, ranks)
    digests = {r.doc_id: r for r in prefix_bpe.encoding_digests(encoded, ranks).collect()}
    for row in encoded.collect():
        text = texts[row.doc_id] or ""
        want = library.encode_ordinary(text)
        assert row.tokens == want
        own = digests[row.doc_id]
        assert own.n_tokens == len(want)
        assert own.ids_sha256 == hashlib.sha256(np.array(want, "<u4").tobytes()).hexdigest()
        assert own.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_prefix_table_follows_appends_and_edits():
    encoder = prefix_bpe.PrefixEncoder(vocabulary("byte_bpe_multi_50k.tiktoken"))
    draw = random.Random(1)
    for _ in range(200):
        data = "".join(draw.choices(["the", " and", "a", "re", "1", "é", "!"], k=60)).encode()
        table = encoder.extend([], data[:50])
        assert encoder.extend(table[:], data) == encoder.extend([], data)
        begin = draw.randrange(len(data))
        table, edited = encoder.replace(encoder.extend([], data), data, begin, begin + 3, b"xyz"[: draw.randrange(4)])
        assert table == encoder.extend([], edited)
        assert b"".join(encoder.tokens[i] for i in encoder.read(table)) == edited


def test_token_files_hold_every_document_in_order(docs, texts):
    library = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    files = token_files.write_token_files(docs, vocabulary("byte_bpe_50k.json"), end=2, length=64)
    rows = token_files.document_tokens(files).orderBy("doc_id").collect()
    start = 0
    for text, row in zip(texts, rows, strict=True):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    sequences = token_files.pa.ipc.open_file(token_files.storage.open_for_reading(files.first().sequences))
    assert sequences.schema.field("input_ids").type.list_size == 64


def test_empty_tables_give_no_rows(docs):
    none = docs.where("false")
    ranks = vocabulary("byte_bpe_multi_50k.tiktoken")
    assert token_counts.token_counts(none, vocabulary("word_bpe_49k.json")).count() == 0
    assert prefix_bpe.encoding_digests(prefix_bpe.encoded_documents(none, ranks), ranks).count() == 0
    assert token_files.document_tokens(token_files.write_token_files(none, vocabulary("byte_bpe_50k.json"))).count() == 0
