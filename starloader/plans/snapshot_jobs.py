"""Jobs over the bulk dumps of the document store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloader.functions import json_values as J
from starloader.operators import snapshots as S
from starloader.plans.change_jobs import decoded_events
from starloader.sources.tables import overwrite_table, read_table
from starloader.session import job, scratch_path


def dump_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "snapshot_files")


@job
def json_snapshot_load(spark: SparkSession, folder: str) -> DataFrame:
    """One row per dumped document, without its old ``_id``; each collection is written as a table of its own."""
    docs, _ = S.snapshot_documents(dump_files(spark, folder))
    out = scratch_path(spark, "snapshot_tables")
    # The folder's name begins with a letter, so that an empty name keeps a folder of its own.
    overwrite_table(docs.withColumn("table", F.concat(F.lit("c_"), "collection")), out, partition_by=["table"])
    return spark.read.schema(docs.schema).parquet(out).select(*docs.columns)


@job
def json_snapshot_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Dump files that do not parse and collections that are not arrays."""
    _, rejects = S.snapshot_documents(dump_files(spark, folder))
    return rejects


@job
def doc_unwrap_extended_json(spark: SparkSession, folder: str) -> DataFrame:
    """Dumped documents (``_id`` kept) with extended-JSON wrappers replaced by plain values."""
    docs, _ = S.snapshot_documents(dump_files(spark, folder), keep_id=True)
    return docs.select("file_name", "collection", "position", J.unwrap_extended_json(F.col("doc")).alias("doc"))


@job
def snapshot_then_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Current state when the dumps are loaded first and the change log applied on top."""
    docs, _ = S.snapshot_documents(dump_files(spark, folder), keep_id=True)
    return S.snapshot_then_changes(docs, decoded_events(spark, folder, dedupe=False))


@job
def snapshot_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Per collection, how the dumped documents compare with the current state of the log."""
    docs, _ = S.snapshot_documents(dump_files(spark, folder), keep_id=True)
    return S.reconcile(docs, decoded_events(spark, folder, dedupe=False))
