"""The relational lakehouse: a typed table per collection and a child table per nested object.

A table's columns come from a catalog with a row per field: ``table_name, field,
column_name, data_type``. Rows come from the current fields of live documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloader.functions import json_values as J
from starloader.functions.names import sanitize_name
from starloader.operators import documents


def child_name(table: Column, field: Column) -> Column:
    """The table of the objects found in ``field`` of ``table``."""
    return F.concat(table, F.lit("_"), sanitize_name(field))


def table_fields(fields: DataFrame, alive: DataFrame) -> DataFrame:
    """``table_name, doc_id, bucket, field, value_json, text`` for every value of every table.

    ``text`` is what a text column holds for the value.

    ``fields`` holds the top-level fields of live documents. Objects are followed level by
    level into their child tables; empty ones have no row there. A document without fields
    has one row here with a null ``field``.
    """
    own = ["table_name", "doc_id", "bucket"]
    nothing = F.lit(None).cast("string")
    found = [alive.select(F.col("collection").alias("table_name"), "doc_id", "bucket", nothing.alias("field"), nothing.alias("value_json"))]
    level = fields.select(F.col("collection").alias("table_name"), "doc_id", "bucket", "field", "value_json")
    while True:
        found.append(level)
        objects = level.where(F.col("value_json").startswith("{") & (J.kind_of_json(F.col("value_json")) == "object")).select(
            child_name(F.col("table_name"), F.col("field")).alias("table_name"), "doc_id", "bucket", F.col("value_json").alias("_obj"))
        level = (objects.select(*own, J.text_fields(F.col("_obj")).alias("_raw"), F.explode(J.variant_fields(F.col("_obj"))).alias("field", "_v"))
                 .select(*own, "field", J.value_json(F.col("_v"), F.col("_raw")[F.col("field")]).alias("value_json")))
        if level.isEmpty():
            break
    out = found[0]
    for part in found[1:]:
        out = out.unionByName(part)
    return out.withColumn("text", column_text(F.col("value_json")))


def column_text(value: Column) -> Column:
    """A JSON value as text: strings and ids as they are, nested objects as ``parent_reference`` replaces them, others as JSON."""
    braced = value.startswith("{") & J.kind_of_json(value).isin("object", "string")
    return F.when(braced, documents.parent_reference(value)).otherwise(J.json_to_text(value))


def typed_rows(rows: DataFrame, columns: list[tuple[str, str, str]]) -> DataFrame:
    """One typed row per document from its rows in ``table_fields``; ``columns`` lists field, column name and type.

    A value that does not fit its column's type is null.
    """
    pair = F.when(F.col("field").isNotNull(), F.struct("field", F.struct("value_json", "text")))
    per_doc = rows.groupBy("bucket", "doc_id").agg(F.map_from_entries(F.collect_list(pair)).alias("m"))

    def value(field: str, kind: str) -> Column:
        own = F.col("m")[field]
        return own["text"] if kind in ("string", "object") else J.json_to_type(own["value_json"], kind)

    return per_doc.select("bucket", "doc_id", *[value(field, kind).alias(name) for field, name, kind in columns])


def column_schema(columns: list[tuple[str, str, str]]) -> str:
    return ", ".join(["doc_id string", *[f"`{name}` {documents.SPARK_TYPE[kind]}" for _, name, kind in columns]])


def cells(table: DataFrame, table_name: str, columns: list[tuple[str, str, str]]) -> DataFrame:
    """``table_name, doc_id, column_name, value_json`` for every value in a typed table that is not null."""
    def text(name: str, kind: str) -> Column:
        value = F.col(f"`{name}`")
        if kind == "timestamp":
            value = F.date_format(value, "yyyy-MM-dd HH:mm:ss.SSSSSS")
        return J.json_quote(value) if kind in ("timestamp", "string", "object") else value.cast("string")

    values = [F.struct(F.lit(name).alias("column_name"), F.when(F.col(f"`{name}`").isNotNull(), text(name, kind)).alias("value_json")) for _, name, kind in columns]
    if not values:
        return table.sparkSession.createDataFrame([], "table_name string, doc_id string, column_name string, value_json string")
    return (table.select(F.lit(table_name).alias("table_name"), "doc_id", F.inline(F.array(*values)))
            .where(F.col("value_json").isNotNull()))
