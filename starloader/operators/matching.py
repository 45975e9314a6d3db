"""Schema matching: which source tables feed the fact and each dimension.

Catalogs are DataFrames, so many source catalogs are matched at once:

* ``columns``: ``catalog, table_name, table_pos, column_name, ordinal, data_type``
* ``fks``: ``catalog, constraint_name, child_table, child_column, parent_table, parent_column, ordinal``
* ``star``: ``target, target_pos, column_name, ordinal, data_type, max_length, role``

Every step is a join or an aggregation keyed by catalog. The two searches that
are sequential by nature run as short driver loops of Spark jobs: the
breadth-first tree walk (one job per tree level) and the greedy dimension
choice (one job per target dimension). Each loop state is checkpointed to the
shared checkpoint folder, which cuts lineage and survives lost executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The dimensions matched, in the order they choose tables.
DIMENSIONS = ("dim_client", "dim_employee", "dim_office", "dim_product")
FACT = "fact_table"


def clean_columns(columns: DataFrame) -> DataFrame:
    """One row per ``(catalog, table_name, column_name)``; exact repeats dropped."""
    return columns.dropDuplicates(["catalog", "table_name", "column_name"])


def foreign_keys(fks: DataFrame) -> DataFrame:
    """Each table's outgoing keys as local column, foreign table and foreign column."""
    return fks.select(
        "catalog", F.col("child_table").alias("table_name"), "constraint_name", "ordinal",
        F.col("child_column").alias("local_column"), F.col("parent_table").alias("foreign_table"),
        F.col("parent_column").alias("foreign_column"))


def fk_graph(fks: DataFrame) -> DataFrame:
    """Undirected adjacency ``catalog, table_name, neighbour``; both orientations, no repeats."""
    forward = fks.select("catalog", F.col("child_table").alias("table_name"), F.col("parent_table").alias("neighbour"))
    backward = fks.select("catalog", F.col("parent_table").alias("table_name"), F.col("child_table").alias("neighbour"))
    return forward.unionByName(backward).distinct()


def join_keys(fks: DataFrame) -> DataFrame:
    """Key column pairs between two different tables, in both orientations."""
    keys = fks.where(F.col("child_table") != F.col("parent_table"))
    a = keys.select("catalog", F.col("child_table").alias("table_a"), F.col("parent_table").alias("table_b"),
                    "constraint_name", "ordinal", F.col("child_column").alias("column_a"),
                    F.col("parent_column").alias("column_b"))
    b = keys.select("catalog", F.col("parent_table").alias("table_a"), F.col("child_table").alias("table_b"),
                    "constraint_name", "ordinal", F.col("parent_column").alias("column_a"),
                    F.col("child_column").alias("column_b"))
    return a.unionByName(b)


def target_columns(star: DataFrame, target: str) -> DataFrame:
    return star.where(F.col("target") == target).select("column_name").distinct()


def fact_table(columns: DataFrame, star: DataFrame, fact: str = FACT) -> DataFrame:
    """Per catalog, the first table (by ``table_pos``) sharing a column name with the fact.

    ``catalog, fact_source, shared`` with ``shared`` the sorted shared names.
    """
    shared = clean_columns(columns).join(F.broadcast(target_columns(star, fact)), "column_name")
    per_table = shared.groupBy("catalog", "table_name").agg(
        F.min("table_pos").alias("table_pos"), F.sort_array(F.collect_set("column_name")).alias("shared"))
    first = per_table.groupBy("catalog").agg(F.min(F.struct("table_pos", "table_name", "shared")).alias("f"))
    return first.select("catalog", F.col("f.table_name").alias("fact_source"), F.col("f.shared").alias("shared"))


def _materialize(df: DataFrame) -> DataFrame:
    return df.checkpoint(eager=True)


def schema_tree(fks: DataFrame, roots: DataFrame) -> DataFrame:
    """Shortest-path tree from each catalog's root over the undirected key graph.

    ``roots`` has ``catalog, root``. Output ``catalog, table_name, parent,
    depth, path``: ``path`` is the smallest (element by element) among the
    shortest paths; sorting by it lists the tree in pre-order with siblings by
    name. One breadth-first level per iteration, each level checkpointed.
    """
    edges = fk_graph(fks).where(F.col("table_name") != F.col("neighbour"))
    visited = _materialize(roots.select(
        "catalog", F.col("root").alias("table_name"), F.lit(None).cast("string").alias("parent"),
        F.lit(0).alias("depth"), F.array(F.col("root")).alias("path")))
    frontier = visited
    depth = 0
    while True:
        depth += 1
        step = (
            frontier.select("catalog", F.col("table_name").alias("from_table"), "path")
            .join(edges.withColumnRenamed("table_name", "from_table"), ["catalog", "from_table"])
            .join(visited.select("catalog", F.col("table_name").alias("neighbour")), ["catalog", "neighbour"], "left_anti")
            .groupBy("catalog", "neighbour")
            .agg(F.min(F.concat("path", F.array("neighbour"))).alias("path"))
            .select("catalog", F.col("neighbour").alias("table_name"),
                    F.element_at("path", -2).alias("parent"), F.lit(depth).alias("depth"), "path")
        )
        frontier = _materialize(step)
        if frontier.isEmpty():
            break
        visited = visited.unionByName(frontier)
    return visited


def overlap_scores(columns: DataFrame, tree: DataFrame, star: DataFrame, dims=DIMENSIONS) -> DataFrame:
    """``catalog, target, table_name, score``: identical column names of each reachable table."""
    targets = star.where(F.col("target").isin(*dims)).select("target", "column_name").distinct()
    reachable = clean_columns(columns).join(tree.select("catalog", "table_name"), ["catalog", "table_name"], "left_semi")
    return (
        reachable.join(F.broadcast(targets), "column_name")
        .groupBy("catalog", "target", "table_name")
        .agg(F.count_distinct("column_name").alias("score"))
    )


def dimensions(scores: DataFrame, tree: DataFrame, star: DataFrame, dims=DIMENSIONS) -> DataFrame:
    """Greedy choice of each dimension's main table, in ``target_pos`` order.

    A target takes the best-scoring table no earlier target took; ties go to
    the table first in pre-order. Output ``catalog, target, table_name, score``.
    """
    order = (star.where(F.col("target").isin(*dims)).groupBy("target").agg(F.min("target_pos").alias("p"))
             .orderBy("p").collect())
    ranked = scores.where(F.col("score") > 0).join(tree.select("catalog", "table_name", "path"), ["catalog", "table_name"])
    chosen = None
    for row in order:
        candidates = ranked.where(F.col("target") == row.target)
        if chosen is not None:
            candidates = candidates.join(chosen.select("catalog", "table_name"), ["catalog", "table_name"], "left_anti")
        best = (
            candidates.groupBy("catalog", "target")
            .agg(F.min(F.struct((-F.col("score")).alias("neg"), F.col("path"), F.col("table_name"))).alias("b"))
            .select("catalog", "target", F.col("b.table_name").alias("table_name"), (-F.col("b.neg")).alias("score"))
        )
        chosen = _materialize(best if chosen is None else chosen.unionByName(best))
    return chosen


def related_tables(chosen: DataFrame, fks: DataFrame, star: DataFrame) -> DataFrame:
    """One-hop neighbours of each main table that are no dimension's main table.

    A neighbour of several main tables goes to the target with the smallest
    ``target_pos``. Output ``catalog, table_name, target``.
    """
    pos = star.groupBy("target").agg(F.min("target_pos").alias("target_pos"))
    mains = chosen.select("catalog", F.col("table_name").alias("main"), "target").join(F.broadcast(pos), "target")
    neighbours = (
        mains.join(fk_graph(fks).withColumnRenamed("table_name", "main"), ["catalog", "main"])
        .where(F.col("neighbour") != F.col("main"))
        .join(chosen.select("catalog", F.col("table_name").alias("neighbour")), ["catalog", "neighbour"], "left_anti")
    )
    return (
        neighbours.groupBy("catalog", "neighbour")
        .agg(F.min(F.struct("target_pos", "target")).alias("t"))
        .select("catalog", F.col("neighbour").alias("table_name"), F.col("t.target").alias("target"))
    )


def star_mapping(columns: DataFrame, fks: DataFrame, star: DataFrame, dims=DIMENSIONS, fact: str = FACT) -> DataFrame:
    """The whole match per catalog as ``catalog, target, role, name, position`` rows.

    Fact source (position 0) and measures (1.. by name); each dimension's main
    table (0) and related tables (1.. by name). Main and related rows naming
    the fact source are removed afterwards; positions are not renumbered.
    """
    facts = fact_table(columns, star, fact)
    tree = schema_tree(fks, facts.select("catalog", F.col("fact_source").alias("root")))
    scores = overlap_scores(columns, tree, star, dims)
    chosen = dimensions(scores, tree, star, dims)
    related = related_tables(chosen, fks, star)
    fact_rows = facts.select("catalog", F.lit(fact).alias("target"), F.lit("fact").alias("role"),
                             F.col("fact_source").alias("name"), F.lit(0).alias("position"))
    measures = facts.select("catalog", F.posexplode("shared").alias("p", "name")).select(
        "catalog", F.lit(fact).alias("target"), F.lit("measure").alias("role"), "name",
        (F.col("p") + 1).alias("position"))
    mains = chosen.select("catalog", "target", F.lit("main").alias("role"), F.col("table_name").alias("name"),
                          F.lit(0).alias("position"))
    w = Window.partitionBy("catalog", "target").orderBy("table_name")
    rel = related.select("catalog", "target", F.lit("related").alias("role"), F.col("table_name").alias("name"),
                         F.row_number().over(w).alias("position"))
    dims_rows = mains.unionByName(rel).join(facts.select("catalog", "fact_source"), "catalog")
    dims_rows = dims_rows.where(F.col("name") != F.col("fact_source")).drop("fact_source")
    return fact_rows.unionByName(measures).unionByName(dims_rows).withColumn("position", F.col("position").cast("int"))


DIMENSIONS = ("dim_client", "dim_employee", "dim_office", "dim_product")


def mapping_documents(mapping: DataFrame, dimensions: tuple[str, ...] = DIMENSIONS) -> DataFrame:
    """The mapping of each catalog as one JSON document, as the load jobs read it: ``catalog, mapping``.

    ``{"fact_matching": {"fact_table": ..., "match_table": [measures]}, "dimension_table": {"dim_client": [main, related ...], ...}}``
    A dimension without tables has an empty array.
    """
    rows = mapping.groupBy("catalog").agg(F.array_sort(F.collect_list(F.struct("target", "position", "role", "name"))).alias("rows"))

    def names(target: str, *roles: str) -> Column:
        own = F.filter("rows", lambda r: (r["target"] == target) & r["role"].isin(*roles))
        return F.transform(own, lambda r: r["name"])

    fact = F.struct(names("fact_table", "fact")[0].alias("fact_table"), names("fact_table", "measure").alias("match_table"))
    tables = F.struct(*[names(d, "main", "related").alias(d) for d in dimensions])
    return rows.select("catalog", F.to_json(F.struct(fact.alias("fact_matching"), tables.alias("dimension_table"))).alias("mapping"))


def column_lineage(mapping: DataFrame, columns: DataFrame, fks: DataFrame, star: DataFrame, fact: str = FACT) -> DataFrame:
    """The source table that feeds each column of the star, per catalog: ``catalog, target, column_name, source_table``.

    A column comes from the first table of its target, by ``position``, that has a column of
    exactly its name. Related tables count only if they have a foreign key to the target's first
    table, because a load can join no others. ``source_table`` is null for columns that a load
    would leave empty. ``mapping`` is a stored ``star_mapping``.
    """
    tables = mapping.where(F.col("role").isin("fact", "main", "related")).select("catalog", "target", "position", F.col("name").alias("table_name"))
    first = tables.groupBy("catalog", "target").agg(F.min_by("table_name", F.struct("position", "table_name")).alias("first"))
    tables = tables.join(first, ["catalog", "target"])
    keys = fks.select("catalog", F.col("child_table").alias("table_name"), F.col("parent_table").alias("first"))
    joined = tables.where(F.col("table_name") != F.col("first")).join(keys, ["catalog", "table_name", "first"], "left_semi")
    usable = tables.where(F.col("table_name") == F.col("first")).unionByName(joined)
    sources = (usable.join(clean_columns(columns).select("catalog", "table_name", "column_name"), ["catalog", "table_name"])
               .groupBy("catalog", "target", "column_name").agg(F.min_by("table_name", F.struct("position", "table_name")).alias("source_table")))
    roles = F.when(F.col("target") == fact, F.col("role") == "measure").otherwise(F.col("role").isin("natural_key", "attribute"))
    wanted = star.where(roles).select("target", "column_name").distinct()
    return (first.select("catalog", "target").join(wanted, "target")
            .join(sources, ["catalog", "target", "column_name"], "left").select("catalog", "target", "column_name", "source_table"))


def fk_components(columns: DataFrame, fks: DataFrame) -> DataFrame:
    """Connected components of each catalog's key graph (direction ignored).

    ``catalog, table_name, component, n_tables`` with ``component`` the
    smallest table name in the component. Labels propagate to the minimum
    over edges until nothing changes (at most the graph diameter rounds).
    """
    nodes = (clean_columns(columns).select("catalog", "table_name")
             .unionByName(fks.select("catalog", F.col("child_table").alias("table_name")))
             .unionByName(fks.select("catalog", F.col("parent_table").alias("table_name")))
             .distinct())
    edges = fk_graph(fks)
    labels = _materialize(nodes.withColumn("component", F.col("table_name")))
    while True:
        incoming = (
            edges.join(labels.select("catalog", F.col("table_name").alias("neighbour"),
                                     F.col("component").alias("c")), ["catalog", "neighbour"])
            .groupBy("catalog", "table_name").agg(F.min("c").alias("c"))
        )
        updated = _materialize(
            labels.join(incoming, ["catalog", "table_name"], "left")
            .select("catalog", "table_name", F.least("component", F.coalesce("c", "component")).alias("component")))
        changed = updated.join(labels.withColumnRenamed("component", "old"), ["catalog", "table_name"]) \
            .where(F.col("component") != F.col("old"))
        labels = updated
        if changed.isEmpty():
            break
    sizes = labels.groupBy("catalog", "component").agg(F.count("*").alias("n_tables"))
    return labels.join(sizes, ["catalog", "component"]).select("catalog", "table_name", "component", "n_tables")


def _grams(name):
    lower = F.lower(name)
    n = F.length(lower)
    grams = F.when(n < 3, F.array(lower)).otherwise(
        F.transform(F.sequence(F.lit(1), F.greatest(n - 2, F.lit(1))), lambda i: F.substring(lower, i, 3)))
    return F.array_distinct(grams)


def column_similarity(columns: DataFrame, star: DataFrame, dims=DIMENSIONS, threshold: float = 0.3) -> DataFrame:
    """Best-matching source column for target columns with no exact-name match.

    Similarity is the Jaccard index of lower-cased 3-character substrings.
    Pairs are found through shared substrings (an inverted index join), so
    only pairs with some overlap are ever formed; pairs without one score 0.
    Ties go to the smallest ``(table_name, column_name)``.
    """
    cat = clean_columns(columns).select("catalog", "table_name", "column_name")
    targets = (star.where(F.col("target").isin(*dims) & F.col("role").isin("natural_key", "attribute"))
               .select("target", F.col("column_name").alias("t_col")).distinct())
    present = cat.select("catalog", F.col("column_name").alias("t_col")).distinct()
    t_ex = targets.select("target", "t_col", _grams(F.col("t_col")).alias("tg")).select(
        "target", "t_col", F.size("tg").alias("nt"), F.explode("tg").alias("g"))
    s_ex = cat.select("catalog", "table_name", "column_name", _grams(F.col("column_name")).alias("sg")).select(
        "catalog", "table_name", "column_name", F.size("sg").alias("ns"), F.explode("sg").alias("g"))
    pairs = (
        s_ex.join(F.broadcast(t_ex), "g")
        .join(present, ["catalog", "t_col"], "left_anti")
        .groupBy("catalog", "target", "t_col", "table_name", "column_name", "nt", "ns")
        .agg(F.count("*").alias("shared"))
        .withColumn("similarity", F.col("shared") / (F.col("nt") + F.col("ns") - F.col("shared")))
    )
    best = pairs.groupBy("catalog", "target", "t_col").agg(
        F.min(F.struct((-F.col("similarity")).alias("neg"), "table_name", "column_name")).alias("b"))
    return (
        best.select("catalog", "target", F.col("t_col").alias("column_name"),
                    F.col("b.table_name").alias("table_name"), F.col("b.column_name").alias("source_column"),
                    (-F.col("b.neg")).alias("similarity"))
        .where(F.col("similarity") >= threshold)
    )
