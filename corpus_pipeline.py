"""A text corpus made ready for training, stage by stage.

Each stage takes the documents that the one before kept. ``run`` applies all of them
to the ``documents`` table of a folder and writes every stage's result as Parquet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloader.llm import decontamination, jobs, language_id, paragraph_dedup, passages, prefix_bpe, simhash
from starloader.llm.storage import stored


def _packed(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and the whole ``row``: columns of the operators cannot clash with those of the documents."""
    return docs.select("doc_id", "text", F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))


def _unpacked(packed: DataFrame, docs: DataFrame, **new: Column) -> DataFrame:
    """The columns of ``docs`` again, some of them with a ``new`` value."""
    return packed.select(*[new.get(c, F.col("row").getField(c)).alias(c) for c in docs.columns])


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Set ``lang`` to the language of the text; documents without any, null and empty ones among them, go."""
    found = language_id.identify(_packed(docs), language_id.train(docs)).where(F.col("lang_pred") != language_id.UNDETERMINED)
    return _unpacked(found, docs, lang=F.col("lang_pred"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Rows that repeat an id are duplicates of each other: the one with the first text in order
    stays. Rows without an id all stay. Texts that are null or empty are duplicates too.
    """
    ids = simhash.near_duplicates(docs).where("doc_id is not null").groupBy("doc_id").agg(F.min("component_id").alias("component"), F.count("*").alias("times"))
    others = ids.where("doc_id <> component or times > 1").select(F.col("doc_id").alias("other"), (F.col("doc_id") == F.col("component")).alias("repeated"))
    joined = _packed(docs).join(stored(others, "near-duplicates"), F.col("doc_id") == F.col("other"), "left")
    first = F.min_by("row", F.struct("text", F.to_json("row"))).alias("row")
    repeated = joined.where("repeated").groupBy("doc_id").agg(first)
    return _unpacked(joined.where("other is null").select("row").unionByName(repeated.select("row")), docs)


def drop_repeated_paragraphs(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that an earlier document has already; documents of which nothing is left go. Null and empty texts stay."""
    kept = paragraph_dedup.without_repeats(_packed(docs), passages.repeated_passages(docs))
    return _unpacked(kept, docs, text=F.col("text"), n_chars=F.length("text").cast("long"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain an item of the ``benchmark`` table. Null and empty texts contain none."""
    found = decontamination.with_leaks(_packed(docs), jobs.table(spark, folder, "benchmark"))
    return _unpacked(found.where(F.size("leaks") == 0), docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``doc_id`` and ``tokens``, the ids of each text; a null text has none."""
    return prefix_bpe.encoded_documents(docs, jobs.tokenizer_file("byte_bpe_multi_50k.tiktoken"))


STAGES = [
    ("language identification", identify_language),
    ("near-duplicate documents", drop_near_duplicates),
    ("repeated paragraphs", drop_repeated_paragraphs),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("byte-level BPE", encode_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The token ids of every document that all stages keep."""
    docs = jobs.table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
