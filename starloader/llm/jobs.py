"""Jobs: each applies one operator to the whole table of a folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloader.llm import (
    decontamination, hamming_search, html_text, kneser_ney, language_id, passages, prefix_bpe, shingle_join, simhash, token_counts,
    token_files, whitening,
)
from starloader.session import configure


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of the folder, in a session set up for the operators."""
    configure(spark)
    # Texts can be long: bound a batch for Python by rows that fit in memory.
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "256")
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 2,048 tokens."""
    return token_counts.token_counts(table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))


def document_encodings(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded and decoded, as digests of its token ids and of the decoded bytes."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    return prefix_bpe.encoding_digests(prefix_bpe.encoded_documents(table(spark, folder, "documents"), ranks), ranks)


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document written to token files, and its place and checksum as read back from them."""
    files = token_files.write_token_files(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return token_files.document_tokens(files)


def _bucket(column: str, buckets: int) -> Column:
    """A stable number below ``buckets`` for each id; null ids count as empty text."""
    return F.crc32(F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")) % buckets


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every 20th one, by inner product."""
    vectors = table(spark, folder, "embeddings")
    return hamming_search.nearest(vectors, vectors.where(F.col("vec_id") % 20 == 0), k=20)


def repeated_paragraphs(spark: SparkSession, folder: str) -> DataFrame:
    """Every paragraph or passage that occurs again in the documents, itself or nearly so, with its class."""
    return passages.repeated_passages(table(spark, folder, "documents"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash of every document and the component of near duplicates it belongs to."""
    return simhash.near_duplicates(table(spark, folder, "documents"), words=3, bits=3)


def overlapping_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The number of five-word shingles of every document, and the component of those that share 80 % of them."""
    return shingle_join.similar_documents(table(spark, folder, "documents"), percent=80, words=5)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the labels of four fifths of them."""
    docs = table(spark, folder, "documents").withColumn("held_out", _bucket("doc_id", 5) == 0)
    trees = language_id.train(docs.where("not held_out"))
    return language_id.identify(docs.select("doc_id", "held_out", "text"), trees).select("doc_id", "held_out", "lang_pred", "score")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return html_text.main_texts(table(spark, folder, "pages"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in a document, with its place and number of edits."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = decontamination.with_leaks(docs, table(spark, folder, "benchmark"))
    return found.select("doc_id", F.inline("leaks"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The log-probability of every document under a model of six sevenths of them."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    held_out = _bucket("doc_id", 7) == 2
    model = kneser_ney.train(docs.where(~held_out))
    columns = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    return kneser_ney.scores(docs, model).select("doc_id", held_out.alias("held_out"), *columns)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on the four leading components of them all, with variance one."""
    found = whitening.whiten(table(spark, folder, "embeddings"), k=4)
    return found.withColumn("deviation", F.col("deviation").try_cast("long"))
