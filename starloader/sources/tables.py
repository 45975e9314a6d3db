"""Reading and writing the Parquet tables the jobs work on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The raw change-message schema, as a message bus delivers it.
CHANGE_LOG_SCHEMA = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
])


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))


def read_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """The change messages of ``<folder>/change_log.parquet``, with their fixed schema.

    They are dealt out by message id: parsing the JSON costs most and spreads over
    all tasks, and copies of a message meet without another shuffle.
    """
    log = spark.read.schema(CHANGE_LOG_SCHEMA).parquet(table_path(folder, "change_log"))
    return log.repartition("topic", "partition", "offset")


def read_lake(spark: SparkSession, folder: str, names=None) -> dict[str, DataFrame]:
    """The lakehouse tables ``lake_<collection>`` keyed by collection name."""
    names = names or ("offices", "employees", "clients", "products", "orders", "orderdetails", "payments")
    return {n: read_table(spark, folder, f"lake_{n}") for n in names}


def overwrite_table(df: DataFrame, path: str, partition_by=None) -> None:
    """Replace the table at ``path`` by ``df``; a rerun gives the same table."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def append_table(df: DataFrame, path: str) -> None:
    """Append ``df`` to the table at ``path``, creating it when missing.

    Appending an empty DataFrame to a missing table still creates the table
    with the DataFrame's schema, so readers always find the columns.
    """
    df.write.mode("append").parquet(path)
