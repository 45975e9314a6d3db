"""Jobs whose result SQL states directly, compared with DuckDB over the same tables."""

from __future__ import annotations

import pytest

from starloader.plans import change_jobs, matching_jobs, warehouse_jobs
from starloader.plans.reference_sql import QUERIES
from tests.helpers import duckdb_over, multiset, spark_rows

JOBS = {
    "cdc_duplicate_deliveries": change_jobs.cdc_duplicate_deliveries,
    "cdc_log_compaction": change_jobs.cdc_log_compaction,
    "cdc_offset_gaps": change_jobs.cdc_offset_gaps,
    "cdc_late_events": change_jobs.cdc_late_events,
    "catalog_columns": matching_jobs.catalog_columns,
    "catalog_foreign_keys": matching_jobs.catalog_foreign_keys,
    "match_fk_graph": matching_jobs.match_fk_graph,
    "match_join_keys": matching_jobs.match_join_keys,
    "match_fact_table": matching_jobs.match_fact_table,
    "jdbc_scan": warehouse_jobs.jdbc_scan,
    "table_append": warehouse_jobs.table_append,
    "dim_denormalize": warehouse_jobs.dim_denormalize,
    "dim_conform": warehouse_jobs.dim_conform,
    "fact_extract": warehouse_jobs.fact_extract,
    "fact_extract_mapped": warehouse_jobs.fact_extract_mapped,
    "dim_calendar": warehouse_jobs.dim_calendar,
    "lake_orphan_keys": warehouse_jobs.lake_orphan_keys,
}


@pytest.mark.parametrize("name", sorted(QUERIES))
@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, data_dir, name, folder_name):
    folder = f"{data_dir}/{folder_name}"
    got = multiset(spark_rows(JOBS[name](spark, folder)))
    want = multiset(duckdb_over(folder).execute(QUERIES[name]).fetchall())
    assert got == want, (len(got), len(want), list((got - want).items())[:3], list((want - got).items())[:3])
