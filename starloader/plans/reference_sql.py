"""Reference SQL (DuckDB dialect) of the jobs whose result SQL states directly.

Keys are job names; the SQL reads the tables registered as views under their
table names. The statements live beside the jobs they describe.
"""

from starloader.plans import change_jobs as C
from starloader.plans import matching_jobs as M
from starloader.plans import warehouse_jobs as W

QUERIES: dict[str, str] = {
    "cdc_duplicate_deliveries": C.DUPLICATE_DELIVERIES_SQL,
    "cdc_log_compaction": C.LOG_COMPACTION_SQL,
    "cdc_offset_gaps": C.OFFSET_GAPS_SQL,
    "cdc_late_events": C.LATE_EVENTS_SQL,
    "catalog_columns": M.CATALOG_COLUMNS_SQL,
    "catalog_foreign_keys": M.CATALOG_FOREIGN_KEYS_SQL,
    "match_fk_graph": M.FK_GRAPH_SQL,
    "match_join_keys": M.JOIN_KEYS_SQL,
    "match_fact_table": M.FACT_TABLE_SQL,
    "jdbc_scan": W.LAKE_ORDERS_SQL,
    "table_append": W.PAYMENTS_APPENDED_TWICE_SQL,
    "dim_denormalize": W.CLIENT_DENORMALIZED_SQL,
    "dim_conform": W.CLIENT_CONFORMED_SQL,
    "fact_extract": W.FACT_EXTRACT_SQL,
    "fact_extract_mapped": W.FACT_EXTRACT_SQL,
    "dim_calendar": W.CALENDAR_SQL,
    "lake_orphan_keys": W.ORPHAN_KEYS_SQL,
}
