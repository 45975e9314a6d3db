"""Jobs that load the star schema from the lakehouse tables.

The lakehouse tables carry no declared keys, so the shop's keys are given
here (``LAKE_KEYS``). Together with the tables' own schemas they form the
lake catalog that schema matching reads, which decides how each dimension
and the fact are assembled.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloader.operators import matching as M
from starloader.operators import warehouse as W
from starloader.session import job, scratch_path
from starloader.sources.tables import append_table, overwrite_table, read_lake, read_table

LAKE_TABLES = ("offices", "employees", "clients", "products", "orders", "orderdetails", "payments")
# Keys between the shop's collections: child table, child column, parent table, parent column.
LAKE_KEYS = (
    ("orderdetails", "order_id", "orders", "order_id"),
    ("orderdetails", "product_id", "products", "product_id"),
    ("orders", "client_id", "clients", "client_id"),
    ("payments", "client_id", "clients", "client_id"),
    ("clients", "sales_rep_employee_id", "employees", "employee_id"),
    ("employees", "office_id", "offices", "office_id"),
    ("products", "product_line", "productlines", "product_line"),
)
DIM_TARGETS = {"client": "dim_client", "employee": "dim_employee", "office": "dim_office", "product": "dim_product"}
INCREMENT_CUTOFF = dt.datetime(2023, 1, 1)
CATALOG = "lake"


def lake_catalog(spark: SparkSession, lake: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """``(columns, fks)`` of the lakehouse, built from table schemas and ``LAKE_KEYS``."""
    rows = []
    for pos, name in enumerate(LAKE_TABLES):
        for ordinal, field in enumerate(lake[name].schema.fields, start=1):
            rows.append((CATALOG, name, pos, field.name, ordinal, field.dataType.simpleString()))
    columns = spark.createDataFrame(rows, "catalog string, table_name string, table_pos int, column_name string, "
                                          "ordinal int, data_type string")
    fks = spark.createDataFrame(
        [(CATALOG, f"fk_{c}_{p}", c, cc, p, pc, 1) for c, cc, p, pc in LAKE_KEYS],
        "catalog string, constraint_name string, child_table string, child_column string, parent_table string, "
        "parent_column string, ordinal int")
    return columns, fks


class StarLoad:
    """Everything needed to load the star from one folder of lakehouse tables."""

    def __init__(self, spark: SparkSession, folder: str, lake: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.folder = folder
        self.lake = lake or read_lake(spark, folder, LAKE_TABLES)
        self.star = read_table(spark, folder, "star_columns")
        self.columns, self.fks = lake_catalog(spark, self.lake)
        self._mapping = None
        self._dims = {}

    @property
    def mapping(self) -> list:
        """The schema match of the lake catalog (metadata rows, collected once)."""
        if self._mapping is None:
            self._mapping = M.star_mapping(self.columns, self.fks, self.star).collect()
        return self._mapping

    def dimension_sources(self, target: str) -> tuple[str | None, list[str]]:
        main = [r.name for r in self.mapping if r.target == target and r.role == "main"]
        related = sorted((r.position, r.name) for r in self.mapping if r.target == target and r.role == "related")
        return (main[0] if main else None), [n for _, n in related]

    def dimension_rows(self, target: str, lake: dict[str, DataFrame] | None = None) -> DataFrame | None:
        """Conformed, distinct rows of one dimension; None when the mapping gives no table."""
        lake = lake or self.lake
        main, related = self.dimension_sources(target)
        if main is None or main not in lake:
            return None
        listed = []
        for name in related:
            pairs = [(pc, cc) for c, cc, p, pc in LAKE_KEYS if c == name and p == main]
            if pairs and name in lake:
                listed.append((lake[name], pairs))
        return W.dimension_rows(W.target_spec(self.star, target), lake[main], listed)

    def dimension(self, target: str) -> DataFrame | None:
        if target not in self._dims:
            rows = self.dimension_rows(target)
            self._dims[target] = None if rows is None else W.load_dimension(W.target_spec(self.star, target), rows)
        return self._dims[target]

    def calendar(self) -> DataFrame:
        dates = self.lake["orders"].select(F.to_date("order_date").alias("d"))
        return W.calendar(self.spark, dates)

    def extract(self) -> DataFrame:
        lk = self.lake
        return W.fact_extract(lk["orders"], lk["orderdetails"], lk["clients"], lk["employees"], lk["offices"])

    def looked_up(self, dims: dict[str, DataFrame] | None = None, cal: DataFrame | None = None) -> DataFrame:
        dims = dims or {k: self.dimension(t) for k, t in DIM_TARGETS.items()}
        return W.lookup_keys(self.extract(), dims, cal if cal is not None else self.calendar())


def _written(rows: DataFrame, path: str) -> DataFrame:
    """Write rows that are read several times, so that their joins run once."""
    overwrite_table(rows, path)
    return rows.sparkSession.read.parquet(path)


# --- queries -------------------------------------------------------------------------

@job
def jdbc_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The orders lakehouse table, read whole."""
    return read_table(spark, folder, "lake_orders")


@job
def table_append(spark: SparkSession, folder: str) -> DataFrame:
    """Create a payments copy by appending nothing, then the table, then the table again."""
    payments = read_table(spark, folder, "lake_payments")
    target = scratch_path(spark, "payments_append")
    append_table(payments.limit(0), target)
    append_table(payments, target)
    append_table(payments, target)
    return spark.read.parquet(target)


@job
def dim_denormalize(spark: SparkSession, folder: str) -> DataFrame:
    """dim_client's wide rows: clients left-joined to payments and orders, distinct."""
    lake = read_lake(spark, folder, ("clients", "payments", "orders"))
    return W.denormalize(lake["clients"], [(lake["payments"], [("client_id", "client_id")]),
                                           (lake["orders"], [("client_id", "client_id")])])


@job
def dim_conform(spark: SparkSession, folder: str) -> DataFrame:
    """dim_client rows projected onto the target columns and deduplicated."""
    load = StarLoad(spark, folder)
    return load.dimension_rows("dim_client")


@job
def dim_surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """dim_client rows numbered 1..n in a fixed total order."""
    return StarLoad(spark, folder).dimension("dim_client")


@job
def dim_load(spark: SparkSession, folder: str) -> DataFrame:
    """All four mapped dimensions, written to the warehouse folder, as JSON rows."""
    load = StarLoad(spark, folder)
    out = scratch_path(spark, "dimensions")
    parts = []
    for target in DIM_TARGETS.values():
        dim = load.dimension(target)
        if dim is None:
            continue
        overwrite_table(dim, f"{out}/{target}")
        stored = spark.read.parquet(f"{out}/{target}")
        parts.append(W.dimension_json(stored, W.target_spec(load.star, target), target))
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


@job
def dim_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """The dim_time calendar over whole years of order dates."""
    load = StarLoad(spark, folder)
    out = scratch_path(spark, "dim_time")
    overwrite_table(load.calendar(), out)
    return spark.read.parquet(out)


def lake_before(lake: dict[str, DataFrame], cutoff: dt.datetime) -> dict[str, DataFrame]:
    """The lakehouse as it was at ``cutoff``: only payments and orders dated before it, the other tables whole."""
    limit = F.lit(cutoff.isoformat(sep=" ")).cast("timestamp_ntz")  # wall-clock time, whatever zone the driver is in
    return lake | {"payments": lake["payments"].where(F.col("payment_date") < limit),
                   "orders": lake["orders"].where(F.col("order_date") < limit)}


@job
def dim_incremental_load(spark: SparkSession, folder: str, cutoff: dt.datetime = INCREMENT_CUTOFF) -> DataFrame:
    """dim_client after a first load of older rows and a second load of all rows."""
    load = StarLoad(spark, folder)
    spec = W.target_spec(load.star, "dim_client")
    early = lake_before(load.lake, cutoff)
    out = scratch_path(spark, "dim_client")
    first = W.load_dimension(spec, load.dimension_rows("dim_client", early))
    overwrite_table(first, out)
    existing = spark.read.parquet(out)
    new_rows = W.incremental_load(existing, load.dimension_rows("dim_client"), spec)
    append_table(new_rows, out)
    return spark.read.parquet(out)


@job
def fact_extract(spark: SparkSession, folder: str) -> DataFrame:
    """One row per order line with client, sales rep, office, product and date."""
    return StarLoad(spark, folder).extract()


@job
def fact_lookup_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Extracted lines with their five surrogate keys."""
    return StarLoad(spark, folder).looked_up()


@job
def fact_validate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Lines rejected for a missing surrogate key, with the keys they miss."""
    _, rejected = W.validate_keys(StarLoad(spark, folder).looked_up())
    return rejected


@job
def fact_load(spark: SparkSession, folder: str) -> DataFrame:
    """The fact table: valid lines, written by overwriting, rejects logged beside it."""
    out = scratch_path(spark, "fact")
    accepted, rejected = W.validate_keys(_written(StarLoad(spark, folder).looked_up(), f"{out}/fact_keys"))
    overwrite_table(rejected, f"{out}/fact_rejects")
    overwrite_table(accepted, f"{out}/fact_table")
    return spark.read.parquet(f"{out}/fact_table")


@job
def fact_extract_mapped(spark: SparkSession, folder: str) -> DataFrame:
    """The fact extract assembled from the schema mapping instead of fixed joins."""
    from starloader.operators.mapped_extract import extract_from_mapping

    load = StarLoad(spark, folder)
    rows = extract_from_mapping(load.lake, load.mapping, LAKE_KEYS, MAPPED_FACT_COLUMNS)
    return rows.select("order_id", "client_id", "order_date", "product_id", "price_one", "quantity",
                       "employee_id", "office_id")


# Natural keys and the order date the fact extract needs: output column, table, column.
MAPPED_FACT_COLUMNS = (
    ("order_id", "orders", "order_id"),
    ("client_id", "orders", "client_id"),
    ("order_date", "orders", "order_date"),
    ("product_id", "orderdetails", "product_id"),
    ("employee_id", "employees", "employee_id"),
    ("office_id", "offices", "office_id"),
)


# --- the whole load ------------------------------------------------------------------

def build_star(spark: SparkSession, folder: str, out: str, lake: dict[str, DataFrame] | None = None) -> dict[str, str]:
    """Match, load the dimensions, the calendar and the fact, each stage reading the last one's output.

    Writes the mapping (one JSON document per catalog), the four dimensions,
    ``dim_time``, ``fact_table`` (overwritten on a rerun), ``fact_rejects``
    and ``constraint_report`` under ``out``; returns their paths. ``lake`` holds the source
    tables, if they are not those of ``folder``.
    """
    load = StarLoad(spark, folder, lake)
    paths = {}
    mapping = M.star_mapping(load.columns, load.fks, load.star)
    paths["mapping"] = f"{out}/mapping"
    load._mapping = mapping.collect()
    # One row for each table of the mapping: the match need not run again to export it.
    M.mapping_documents(spark.createDataFrame(load._mapping, mapping.schema)).write.mode("overwrite").json(paths["mapping"])
    stored = {}
    for key, target in DIM_TARGETS.items():
        dim = load.dimension(target)
        if dim is None:
            continue
        paths[target] = f"{out}/{target}"
        overwrite_table(dim, paths[target])
        stored[key] = spark.read.parquet(paths[target])
    paths["dim_time"] = f"{out}/dim_time"
    overwrite_table(load.calendar(), paths["dim_time"])
    cal = spark.read.parquet(paths["dim_time"])
    accepted, rejected = W.validate_keys(_written(load.looked_up(stored, cal), f"{out}/fact_keys"))
    paths["fact_rejects"] = f"{out}/fact_rejects"
    overwrite_table(rejected, paths["fact_rejects"])
    paths["fact_table"] = f"{out}/fact_table"
    overwrite_table(accepted, paths["fact_table"])
    tables = {DIM_TARGETS[k]: v for k, v in stored.items()}
    tables["dim_time"] = cal
    tables["fact_table"] = spark.read.parquet(paths["fact_table"])
    paths["constraint_report"] = f"{out}/constraint_report"
    overwrite_table(W.check_constraints(load.star, tables), paths["constraint_report"])
    return paths


class LoadedStar:
    """A star loaded by ``build_star`` into a fresh folder under the checkpoint root."""

    def __init__(self, spark: SparkSession, folder: str, lake: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.paths = build_star(spark, folder, scratch_path(spark, "star"), lake)

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.paths[name])


@job
def star_full_load(spark: SparkSession, folder: str) -> DataFrame:
    """The fact table of a full star load."""
    return LoadedStar(spark, folder).table("fact_table")


@job
def star_fact_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines that a full star load rejected, with the surrogate keys they lack."""
    return LoadedStar(spark, folder).table("fact_rejects")


@job
def star_check_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """Key, not-null and length violations of the loaded star."""
    return LoadedStar(spark, folder).table("constraint_report")


def _facts_with(star: LoadedStar) -> DataFrame:
    return star.table("fact_table")


@job
def star_revenue_by_month_line(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and lines per calendar month and product line."""
    star = LoadedStar(spark, folder)
    cal = star.table("dim_time").select(F.col("sk_time").alias("sk_order_time"), "year", "month")
    prod = star.table("dim_product").select("sk_product", "product_line")
    facts = _facts_with(star).join(cal, "sk_order_time").join(prod, "sk_product")
    return facts.groupBy("year", "month", "product_line").agg(
        F.sum(F.col("price_one") * F.col("quantity")).alias("revenue"), F.count("*").alias("n_lines"))


@job
def star_top_clients(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The ``n`` clients with the highest revenue."""
    star = LoadedStar(spark, folder)
    clients = star.table("dim_client").select("sk_client", "client_id", "client_name")
    per = (_facts_with(star).join(clients, "sk_client")
           .groupBy("client_id").agg(F.sum(F.col("price_one") * F.col("quantity")).alias("revenue"),
                                     F.count("*").alias("n_lines"),
                                     F.min(F.struct("sk_client", "client_name")).alias("c")))
    top = per.orderBy(F.desc_nulls_last("revenue"), "client_id").limit(n)
    from pyspark.sql import Window
    w = Window.orderBy(F.desc_nulls_last("revenue"), "client_id")
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "client_id",
                      F.col("c.client_name").alias("client_name"), "revenue", "n_lines")


@job
def star_office_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue rolled up office → country → territory → total."""
    star = LoadedStar(spark, folder)
    offices = star.table("dim_office").select("sk_office", "territory", "country", "office_id")
    facts = _facts_with(star).join(offices, "sk_office")
    rolled = facts.rollup("territory", "country", "office_id").agg(
        F.sum(F.col("price_one") * F.col("quantity")).alias("revenue"), F.count("*").alias("n_lines"),
        F.grouping_id().alias("gid"))
    level = F.when(F.col("gid") == 0, 0).when(F.col("gid") == 1, 1).when(F.col("gid") == 3, 2).otherwise(3)
    return rolled.select(level.cast("int").alias("level"), "territory", "country", "office_id", "revenue", "n_lines")


@job
def star_distinct_clients_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct buying clients per calendar month."""
    star = LoadedStar(spark, folder)
    cal = star.table("dim_time").select(F.col("sk_time").alias("sk_order_time"), "year", "month")
    clients = star.table("dim_client").select("sk_client", "client_id")
    facts = _facts_with(star).join(cal, "sk_order_time").join(clients, "sk_client")
    return facts.groupBy("year", "month").agg(
        F.count("*").alias("n_lines"), F.approx_count_distinct("client_id", 0.01).cast("double").alias("clients_est"))


# --- lakehouse checks ----------------------------------------------------------------

NATURAL_KEYS = (
    ("lake_offices", "office_id"), ("lake_employees", "employee_id"), ("lake_clients", "client_id"),
    ("lake_products", "product_id"), ("lake_orders", "order_id"), ("lake_payments", "check_id"),
)
REFERENCES = (
    ("lake_orderdetails", "order_id", "lake_orders", "order_id"),
    ("lake_orderdetails", "product_id", "lake_products", "product_id"),
    ("lake_orders", "client_id", "lake_clients", "client_id"),
    ("lake_payments", "client_id", "lake_clients", "client_id"),
    ("lake_clients", "sales_rep_employee_id", "lake_employees", "employee_id"),
    ("lake_employees", "office_id", "lake_offices", "office_id"),
)


@job
def lake_duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Natural keys held by more than one row, with the number of distinct rows among them."""
    parts = []
    for table, key in NATURAL_KEYS:
        df = read_table(spark, folder, table)
        parts.append(
            df.where(F.col(key).isNotNull())
            .groupBy(F.col(key).cast("string").alias("key_value"))
            .agg(F.count("*").alias("n_rows"), F.count_distinct(F.struct(*df.columns)).alias("n_distinct_rows"))
            .where("n_rows > 1")
            .select(F.lit(table).alias("table_name"), "key_value", "n_rows", "n_distinct_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


@job
def lake_orphan_keys(spark: SparkSession, folder: str) -> DataFrame:
    """References that point at no parent row, per reference."""
    parts = []
    for child, ccol, parent, pcol in REFERENCES:
        c = read_table(spark, folder, child).select(F.col(ccol).alias("v")).where(F.col("v").isNotNull())
        c = c.groupBy("v").agg(F.count("*").alias("n"))  # one row for each key, however often it occurs
        p = read_table(spark, folder, parent).select(F.col(pcol).alias("v")).where(F.col("v").isNotNull()).distinct()
        flagged = c.join(p.withColumn("found", F.lit(True)), "v", "left")
        parts.append(flagged.agg(
            F.coalesce(F.sum("n"), F.lit(0)).alias("n_child_rows"),
            F.coalesce(F.sum(F.when(F.col("found").isNull(), F.col("n"))), F.lit(0)).alias("n_orphan_rows"),
            F.count_if(F.col("found").isNull()).alias("n_orphan_keys"))
            .select(F.lit(child).alias("child_table"), F.lit(ccol).alias("child_column"),
                    F.lit(parent).alias("parent_table"), "n_child_rows", "n_orphan_rows", "n_orphan_keys"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Reference SQL (DuckDB) stating what some of these jobs return, used by the tests.
LAKE_ORDERS_SQL = "SELECT * FROM lake_orders"

PAYMENTS_APPENDED_TWICE_SQL = "SELECT * FROM lake_payments UNION ALL SELECT * FROM lake_payments"

CLIENT_DENORMALIZED_SQL = """
SELECT DISTINCT c.*, p.check_id, p.payment_date, p.amount, o.order_id, o.order_date, o.required_date,
       o.shipped_date, o.status, o.comments
FROM lake_clients c
LEFT JOIN lake_payments p ON c.client_id = p.client_id
LEFT JOIN lake_orders o ON c.client_id = o.client_id
"""

CLIENT_CONFORMED_SQL = """
SELECT DISTINCT c.client_id, c.client_name, c.first_name, c.last_name, c.phone, c.address_line_1,
       c.address_line_2, c.city, c.state, c.zip_code, c.country, CAST(NULL AS BIGINT) AS employee_id,
       c.credit_limit, p.check_id
FROM lake_clients c LEFT JOIN lake_payments p ON c.client_id = p.client_id
"""

FACT_EXTRACT_SQL = """
SELECT o.order_id, o.client_id, CAST(o.order_date AS DATE) AS order_date, d.product_id, d.price_one,
       d.quantity, e.employee_id, f.office_id
FROM lake_orders o
JOIN lake_orderdetails d ON o.order_id = d.order_id
JOIN lake_clients c ON o.client_id = c.client_id
LEFT JOIN lake_employees e ON c.sales_rep_employee_id = e.employee_id
JOIN lake_offices f ON e.office_id = f.office_id
"""

CALENDAR_SQL = """
WITH r AS (SELECT make_date(year(min(order_date)), 1, 1) AS lo, make_date(year(max(order_date)), 12, 31) AS hi
           FROM lake_orders),
d AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date, lo FROM r)
SELECT CAST(date - lo + 1 AS BIGINT) AS sk_time, date, year(date) AS year, quarter(date) AS quarter,
       month(date) AS month, day(date) AS day_of_month, week(date) AS week_of_year,
       isodow(date) - 1 AS day_of_week, strftime(date, '%A') AS day_name, strftime(date, '%a') AS day_abbr,
       strftime(date, '%B') AS month_name, strftime(date, '%b') AS month_abbr,
       strftime(date, '%Y-%m-%d') AS date_text, strftime(date, '%Y') AS year_text,
       'Q' || quarter(date) AS quarter_name, lpad(CAST(day(date) AS VARCHAR), 2, '0') AS day_of_month_text,
       lpad(CAST(week(date) AS VARCHAR), 2, '0') AS week_of_year_text
FROM d
"""

ORPHAN_KEYS_SQL = " UNION ALL ".join(
    f"""SELECT '{child}' AS child_table, '{ccol}' AS child_column, '{parent}' AS parent_table,
       count(*) AS n_child_rows,
       count(*) FILTER (WHERE p.v IS NULL) AS n_orphan_rows,
       count(DISTINCT c.{ccol}) FILTER (WHERE p.v IS NULL) AS n_orphan_keys
FROM {child} c LEFT JOIN (SELECT DISTINCT {pcol} AS v FROM {parent}) p ON c.{ccol} = p.v
WHERE c.{ccol} IS NOT NULL"""
    for child, ccol, parent, pcol in REFERENCES)
