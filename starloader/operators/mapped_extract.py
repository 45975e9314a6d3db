"""The fact extract assembled from a schema mapping instead of fixed joins.

Starting at the fact source, tables are joined along child-to-parent keys
(so each fact row keeps its grain: a child row has at most one parent per
key value, and repeated parent keys multiply rows exactly as a plain join
does). Only tables on a path to a requested column are joined.
"""

from __future__ import annotations

from collections import deque

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def _prefixed(df: DataFrame, table: str) -> DataFrame:
    return df.select(*[F.col(c).alias(f"{table}__{c}") for c in df.columns])


def key_paths(fact_source: str, keys) -> dict[str, list[tuple[str, str, list[tuple[str, str]]]]]:
    """Breadth-first paths from the fact source over child-to-parent keys.

    ``keys`` holds ``(child, child column, parent, parent column)``; the
    result maps each reachable table to its join steps ``(child, parent, pairs)``.
    Siblings are visited by name, so the paths do not depend on key order.
    """
    edges: dict[str, dict[str, list[tuple[str, str]]]] = {}
    for child, ccol, parent, pcol in keys:
        edges.setdefault(child, {}).setdefault(parent, []).append((ccol, pcol))
    paths = {fact_source: []}
    queue = deque([fact_source])
    while queue:
        table = queue.popleft()
        for parent in sorted(edges.get(table, {})):
            if parent not in paths:
                paths[parent] = paths[table] + [(table, parent, edges[table][parent])]
                queue.append(parent)
    return paths


def extract_from_mapping(lake: dict[str, DataFrame], mapping_rows, keys, wanted) -> DataFrame:
    """Fact rows: the requested natural-key and date columns, then the mapped measures.

    ``mapping_rows`` are the ``target, role, name, position`` rows of the
    match; ``wanted`` lists ``(output column, table, column)``. Date-time
    columns named ``*_date`` are cut to calendar dates.
    """
    fact_source = next(r.name for r in mapping_rows if r.role == "fact")
    measures = [r.name for r in sorted((r for r in mapping_rows if r.role == "measure"), key=lambda r: r.position)]
    paths = key_paths(fact_source, keys)
    needed = []
    for _, table, _ in wanted:
        if table not in paths:
            raise ValueError(f"table {table} is not reachable from {fact_source} over keys")
        for step in paths[table]:
            if step not in needed:
                needed.append(step)
    out = _prefixed(lake[fact_source], fact_source)
    for child, parent, pairs in needed:
        right = _prefixed(lake[parent], parent)
        cond = None
        for ccol, pcol in pairs:
            term = F.col(f"{child}__{ccol}") == F.col(f"{parent}__{pcol}")
            cond = term if cond is None else cond & term
        out = out.join(right, cond)
    cols = []
    for name, table, column in wanted:
        c = F.col(f"{table}__{column}")
        cols.append((F.to_date(c) if name.endswith("_date") else c).alias(name))
    measure_cols = [F.col(f"{fact_source}__{m}").alias(m) for m in measures]
    return out.select(*cols, *measure_cols)
