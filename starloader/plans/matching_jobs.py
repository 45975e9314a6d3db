"""Jobs that match source catalogs against the target star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloader.operators import matching as M
from starloader.sources.tables import overwrite_table, read_table
from starloader.session import job, scratch_path


def _inputs(spark: SparkSession, folder: str):
    return (read_table(spark, folder, "catalog_columns"), read_table(spark, folder, "catalog_fks"),
            read_table(spark, folder, "star_columns"))


@job
def catalog_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Every column of every source catalog, repeats dropped."""
    return M.clean_columns(read_table(spark, folder, "catalog_columns")).select(
        "catalog", "table_name", "table_pos", "column_name", "ordinal", "data_type")


@job
def catalog_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Outgoing foreign keys of every table."""
    return M.foreign_keys(read_table(spark, folder, "catalog_fks"))


@job
def match_fk_graph(spark: SparkSession, folder: str) -> DataFrame:
    """Undirected table adjacency per catalog."""
    return M.fk_graph(read_table(spark, folder, "catalog_fks"))


@job
def match_join_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Key column pairs between tables, both orientations."""
    return M.join_keys(read_table(spark, folder, "catalog_fks"))


@job
def match_fact_table(spark: SparkSession, folder: str) -> DataFrame:
    """The fact's source table per catalog and its shared columns."""
    columns, _, star = _inputs(spark, folder)
    return M.fact_table(columns, star)


def _tree(spark, folder):
    columns, fks, star = _inputs(spark, folder)
    facts = M.fact_table(columns, star)
    return columns, fks, star, M.schema_tree(fks, facts.select("catalog", F.col("fact_source").alias("root")))


@job
def match_schema_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Tables reachable from the fact source as a shortest-path tree."""
    return _tree(spark, folder)[3]


@job
def match_overlap_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Shared column names of each dimension and each reachable table."""
    columns, fks, star, tree = _tree(spark, folder)
    return M.overlap_scores(columns, tree, star).where(F.col("score") > 0)


@job
def match_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """Greedy main-table choice per dimension."""
    columns, fks, star, tree = _tree(spark, folder)
    return M.dimensions(M.overlap_scores(columns, tree, star), tree, star)


@job
def match_related_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Neighbours attached to each dimension's main table."""
    columns, fks, star, tree = _tree(spark, folder)
    chosen = M.dimensions(M.overlap_scores(columns, tree, star), tree, star)
    return M.related_tables(chosen, fks, star)


def export_mapping(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Match every catalog, write the mapping to ``out/mapping`` and a document per catalog to ``out/documents``; a rerun replaces both."""
    columns, fks, star = _inputs(spark, folder)
    overwrite_table(M.star_mapping(columns, fks, star), f"{out}/mapping")
    mapping = spark.read.parquet(f"{out}/mapping")
    M.mapping_documents(mapping).coalesce(1).write.mode("overwrite").json(f"{out}/documents")
    return mapping


@job
def match_star_mapping(spark: SparkSession, folder: str) -> DataFrame:
    """The whole schema match per catalog; its documents are exported beside it."""
    return export_mapping(spark, folder, scratch_path(spark, "star_mapping"))


@job
def match_mapping_export(spark: SparkSession, folder: str) -> DataFrame:
    """The exported mapping document of every catalog, read back."""
    out = scratch_path(spark, "star_mapping")
    export_mapping(spark, folder, out)
    return spark.read.schema("catalog string, mapping string").json(f"{out}/documents")


@job
def star_column_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Which source table feeds each column of the star, and which columns a load would leave empty."""
    columns, fks, star = _inputs(spark, folder)
    path = scratch_path(spark, "star_mapping")
    overwrite_table(M.star_mapping(columns, fks, star), path)
    return M.column_lineage(spark.read.parquet(path), columns, fks, star)


@job
def match_fk_components(spark: SparkSession, folder: str) -> DataFrame:
    """Connected components of each catalog's key graph."""
    columns, fks, _ = _inputs(spark, folder)
    return M.fk_components(columns, fks)


@job
def match_column_similarity(spark: SparkSession, folder: str) -> DataFrame:
    """Closest source columns for target columns without an exact-name match."""
    columns, _, star = _inputs(spark, folder)
    return M.column_similarity(columns, star)


# Reference SQL (DuckDB) stating what some of these jobs return, used by the tests.
CATALOG_COLUMNS_SQL = """
SELECT DISTINCT catalog, table_name, table_pos, column_name, ordinal, data_type FROM catalog_columns
"""

CATALOG_FOREIGN_KEYS_SQL = """
SELECT catalog, child_table AS table_name, constraint_name, ordinal, child_column AS local_column,
       parent_table AS foreign_table, parent_column AS foreign_column
FROM catalog_fks
"""

FK_GRAPH_SQL = """
SELECT catalog, child_table AS table_name, parent_table AS neighbour FROM catalog_fks
UNION
SELECT catalog, parent_table AS table_name, child_table AS neighbour FROM catalog_fks
"""

JOIN_KEYS_SQL = """
SELECT catalog, child_table AS table_a, parent_table AS table_b, constraint_name, ordinal,
       child_column AS column_a, parent_column AS column_b
FROM catalog_fks WHERE child_table <> parent_table
UNION ALL
SELECT catalog, parent_table, child_table, constraint_name, ordinal, parent_column, child_column
FROM catalog_fks WHERE child_table <> parent_table
"""

FACT_TABLE_SQL = """
WITH t AS (SELECT DISTINCT column_name FROM star_columns WHERE target = 'fact_table'),
c AS (SELECT DISTINCT catalog, table_name, table_pos, column_name FROM catalog_columns),
s AS (SELECT c.catalog, c.table_name, min(c.table_pos) AS pos, list_sort(list_distinct(list(c.column_name))) AS shared
      FROM c JOIN t USING (column_name) GROUP BY c.catalog, c.table_name)
SELECT catalog, table_name AS fact_source, shared FROM (
  SELECT *, row_number() OVER (PARTITION BY catalog ORDER BY pos, table_name) AS rn FROM s) WHERE rn = 1
"""
