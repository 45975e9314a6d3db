"""Warehouse load: dimensions with surrogate keys, the calendar and the fact table.

The star's shape comes from the ``star_columns`` table (``target, target_pos,
column_name, ordinal, data_type, max_length, role``); only that metadata is
collected to the driver. Row data stays distributed:

* surrogate keys come from a range-partitioned sort that is written once,
  numbered inside each partition and shifted by per-partition offsets;
* fact lookups join each natural key to ``min(sk)`` per key, so a repeated
  natural key never multiplies fact rows;
* which side of a join is broadcast is left to Spark: the planner broadcasts
  a side only when its measured size (written tables report their file
  sizes) is under ``spark.sql.autoBroadcastJoinThreshold``, and adaptive
  execution re-checks with the actual shuffle sizes at run time.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloader.functions.calendar import calendar_columns

# Spark type of each declared warehouse column type.
WAREHOUSE_TYPES = {
    "integer": "bigint", "bigint": "bigint", "character varying": "string", "text": "string",
    "double precision": "double", "date": "date", "timestamp without time zone": "timestamp_ntz",
}
FACT_KEYS = ("sk_client", "sk_product", "sk_employee", "sk_office", "sk_order_time")


@dataclass(frozen=True)
class TargetColumn:
    name: str
    spark_type: str
    role: str
    max_length: int | None


def target_spec(star: DataFrame, target: str) -> list[TargetColumn]:
    """Columns of one star table in declared order (metadata, collected)."""
    rows = star.where(F.col("target") == target).orderBy("ordinal").collect()
    return [TargetColumn(r.column_name, WAREHOUSE_TYPES.get(r.data_type, "string"), r.role, r.max_length) for r in rows]


def cast_to(col: Column, spark_type: str) -> Column:
    """Cast a source column to its warehouse type; integers become decimal text for text columns."""
    return col.try_cast(spark_type)


# --- dimensions ----------------------------------------------------------------------

def denormalize(main: DataFrame, listed: list[tuple[DataFrame, list[tuple[str, str]]]]) -> DataFrame:
    """Left-join a dimension's main table to each listed table whose key points at it.

    ``listed`` holds ``(table, [(main column, listed column), ...])`` for the
    tables to join, in mapping order. Columns: the main table's, then each
    listed table's columns not yet present (the earlier table wins a clash).
    Distinct over the whole row, nulls equal.

    Repeated rows are dropped from each table before it is joined. The combinations are then
    distinct by themselves, so they need not be held and compared, however many a key has.
    """
    out, same_types = main.distinct(), True
    present = list(main.columns)
    for i, (table, pairs) in enumerate(listed):
        alias = f"_t{i}"
        keep = [c for c in table.columns if c not in present]
        needed = dict.fromkeys([*(lcol for _, lcol in pairs), *keep])
        t = table.select(*[F.col(c).alias(f"{alias}_{c}") for c in needed]).distinct()
        cond = None
        for mcol, lcol in pairs:
            term = F.col(mcol) == F.col(f"{alias}_{lcol}")
            cond = term if cond is None else cond & term
            same_types &= out.select(mcol).schema[0].dataType == table.select(lcol).schema[0].dataType
        out = out.join(t, cond, "left")
        out = out.select(*present, *[F.col(f"{alias}_{c}").alias(c) for c in keep])
        present += keep
    # Keys of another type can be equal to the main one without being equal to each other.
    return out if same_types else out.distinct()


def conform(rows: DataFrame, spec: list[TargetColumn], skip_roles=("surrogate_key",)) -> DataFrame:
    """Project rows onto a dimension's columns by exact name, typed nulls elsewhere, then distinct."""
    cols = []
    for c in spec:
        if c.role in skip_roles:
            continue
        src = F.col(c.name) if c.name in rows.columns else F.lit(None)
        cols.append(cast_to(src, c.spark_type).alias(c.name))
    return rows.select(*cols).distinct()


def surrogate_keys(df: DataFrame, order: list[str], sk: str, start: int = 1) -> DataFrame:
    """Number rows ``start, start+1, ...`` in a total order, dense and repeatable.

    The rows are range-partitioned on ``order`` (ascending, nulls first,
    strings by code point) and written once to the checkpoint folder, so the
    numbering cannot change between evaluations. Each row's number is its
    partition's offset (a running count over the partitions' sizes, one row
    per partition) plus its position inside the partition. No step gathers
    the rows in one task. ``order`` must make rows unique.
    """
    keys = [F.col(c).asc_nulls_first() for c in order]
    # Within one partition the generated ids run consecutively from pid << 33.
    numbered = (
        df.orderBy(*keys)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_local", F.monotonically_increasing_id() - F.shiftleft(F.col("_pid").cast("bigint"), 33) + 1)
        .checkpoint(eager=True)
    )
    sizes = numbered.groupBy("_pid").agg(F.count("*").alias("_n"))
    offsets = sizes.select("_pid", (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(
        Window.unboundedPreceding, -1))).alias("_off"))
    offsets = F.broadcast(offsets.fillna(0, ["_off"]))
    return (numbered.join(offsets, "_pid")
            .withColumn(sk, (F.col("_off") + F.col("_local") + F.lit(start - 1)).cast("bigint"))
            .drop("_pid", "_local", "_off"))


def dimension_rows(spec: list[TargetColumn], main: DataFrame,
                   listed: list[tuple[DataFrame, list[tuple[str, str]]]] | None = None) -> DataFrame:
    """Distinct conformed rows of one dimension, joining only listed tables that add a target column."""
    wanted = {c.name for c in spec}
    useful = [(t, pairs) for t, pairs in (listed or [])
              if any(c in wanted and c not in main.columns for c in t.columns)]
    if useful:
        main = denormalize(main, useful)
    return conform(main, spec)


def load_dimension(spec: list[TargetColumn], rows: DataFrame) -> DataFrame:
    """Add the surrogate key, ordered by natural key then the other columns, nulls first."""
    sk = next(c.name for c in spec if c.role == "surrogate_key")
    order = [c.name for c in spec if c.role == "natural_key"] + \
            [c.name for c in spec if c.role not in ("surrogate_key", "natural_key")]
    keyed = surrogate_keys(rows, order, sk)
    return keyed.select(sk, *[c for c in order])


def incremental_load(existing: DataFrame, rows: DataFrame, spec: list[TargetColumn]) -> DataFrame:
    """Rows of ``rows`` not already in ``existing`` (all columns, nulls equal), keyed after its max key.

    Existing rows keep their keys; the result is what must be appended.
    """
    sk = next(c.name for c in spec if c.role == "surrogate_key")
    cols = [c.name for c in spec if c.role != "surrogate_key"]
    cond = None
    for c in cols:
        term = rows[c].eqNullSafe(existing[c])
        cond = term if cond is None else cond & term
    new_rows = rows.join(existing, cond, "left_anti")
    top = existing.agg(F.max(sk)).first()[0] or 0
    order = [c.name for c in spec if c.role == "natural_key"] + \
            [c.name for c in spec if c.role not in ("surrogate_key", "natural_key")]
    return surrogate_keys(new_rows, order, sk, start=top + 1).select(sk, *order)


def calendar(spark: SparkSession, dates: DataFrame) -> DataFrame:
    """One row per day over whole years covering ``dates`` (column ``d``; nulls ignored)."""
    span = dates.agg(F.min("d").alias("lo"), F.max("d").alias("hi")).first()
    if span.lo is None:
        raise ValueError("no dates to cover with a calendar")
    first = F.make_date(F.lit(span.lo.year), F.lit(1), F.lit(1))
    last = F.make_date(F.lit(span.hi.year), F.lit(12), F.lit(31))
    days = spark.range(1).select(F.datediff(last, first).alias("n")).first().n + 1
    frame = spark.range(days).select(F.date_add(first, F.col("id").cast("int")).alias("date"))
    return frame.select(*calendar_columns(F.col("date"), first))


def calendar_growth(existing: DataFrame, wanted: DataFrame) -> DataFrame:
    """The days of the calendar ``wanted`` that ``existing`` lacks, with keys after its last: later days first, then earlier ones."""
    span = existing.agg(F.max("sk_time").alias("top"), F.min("date").alias("first")).first()
    new = wanted.drop("sk_time").join(existing.select("date"), "date", "left_anti").withColumn("_before", F.col("date") < F.lit(span.first))
    return surrogate_keys(new, ["_before", "date"], "sk_time", start=span.top + 1).select(*existing.columns)


def dimension_json(dim: DataFrame, spec: list[TargetColumn], target: str) -> DataFrame:
    """``target, sk, natural_key, attrs``: a dimension row with the other columns as a JSON object."""
    sk = next(c.name for c in spec if c.role == "surrogate_key")
    nk = next(c.name for c in spec if c.role == "natural_key")
    others = [c.name for c in spec if c.role not in ("surrogate_key", "natural_key")]
    attrs = F.to_json(F.struct(*[F.col(c) for c in others]), {"ignoreNullFields": "false"})
    return dim.select(F.lit(target).alias("target"), F.col(sk).alias("sk"),
                      F.col(nk).cast("string").alias("natural_key"), attrs.alias("attrs"))


# --- fact --------------------------------------------------------------------------

def fact_extract(orders: DataFrame, details: DataFrame, clients: DataFrame,
                 employees: DataFrame, offices: DataFrame) -> DataFrame:
    """One row per order line with its client, sales rep, office, product, date and measures.

    Lines join their order and client (inner), the client's sales rep (left)
    and that employee's office (inner), so a line whose client has no sales
    rep or office is dropped. Repeated keys multiply rows, as joins do.
    """
    o = orders.select("order_id", "client_id", F.to_date("order_date").alias("order_date"))
    d = details.select("order_id", "product_id", "price_one", "quantity")
    c = clients.select(F.col("client_id"), F.col("sales_rep_employee_id"))
    e = employees.select(F.col("employee_id"), F.col("office_id").alias("e_office_id"))
    f = offices.select(F.col("office_id"))
    return (
        d.join(o, "order_id")
        .join(c, "client_id")
        .join(e, F.col("sales_rep_employee_id") == F.col("employee_id"), "left")
        .join(f, F.col("e_office_id") == F.col("office_id"))
        .select("order_id", "client_id", "order_date", "product_id", "price_one", "quantity",
                "employee_id", "office_id")
    )


def _first_key(dim: DataFrame, nk: str, sk: str, key_type: str | None = None) -> DataFrame:
    key = F.col(nk) if key_type is None else F.col(nk).cast(key_type)
    return dim.where(F.col(nk).isNotNull()).groupBy(key.alias("_nk")).agg(F.min(sk).alias(sk))


def lookup_keys(extract: DataFrame, dims: dict[str, DataFrame], cal: DataFrame) -> DataFrame:
    """Add the five surrogate keys: the smallest key of each natural key, or null.

    ``dims`` maps ``client``, ``product``, ``employee`` and ``office`` to the
    loaded dimensions. Offices are matched on the decimal text the dimension
    stores. Each dimension is first reduced to one row per natural key.
    """
    specs = [
        ("client", "client_id", "client_id", "sk_client", None),
        ("product", "product_id", "product_id", "sk_product", None),
        ("employee", "employee_id", "employee_id", "sk_employee", None),
        ("office", "office_id", "office_id", "sk_office", "string"),
    ]
    out = extract
    for dim_name, fact_col, dim_col, sk, key_type in specs:
        keys = _first_key(dims[dim_name], dim_col, sk)
        probe = F.col(fact_col) if key_type is None else F.col(fact_col).cast(key_type)
        out = out.join(keys, probe == F.col("_nk"), "left").drop("_nk")
    times = cal.select(F.col("date").alias("_d"), F.col("sk_time").alias("sk_order_time"))
    out = out.join(times, F.col("order_date") == F.col("_d"), "left").drop("_d")
    return out.select(*extract.columns, *FACT_KEYS)


def missing_keys(keys=FACT_KEYS) -> Column:
    """Names of the null surrogate keys of a row, in key order."""
    return F.filter(F.array(*[F.when(F.col(k).isNull(), F.lit(k)) for k in keys]), lambda x: x.isNotNull())


def validate_keys(looked_up: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split looked-up rows into ``(accepted fact rows, rejected rows with their missing keys)``."""
    all_present = F.lit(True)
    for k in FACT_KEYS:
        all_present = all_present & F.col(k).isNotNull()
    accepted = looked_up.where(all_present).select(*FACT_KEYS, "price_one", "quantity")
    rejected = looked_up.where(~all_present).select(
        "order_id", "client_id", "order_date", "product_id", "employee_id", "office_id",
        missing_keys().alias("missing"))
    return accepted, rejected


#: What can keep an order line out of the fact table, in the order of the tests.
OUTCOMES = ("no_order", "no_client", "no_sales_rep", "no_office", "no_product", "no_date", "loaded")


def load_audit(orders: DataFrame, details: DataFrame, clients: DataFrame, employees: DataFrame, offices: DataFrame,
               products: DataFrame) -> DataFrame:
    """Every order line's outcome: loaded, or the first test that it fails.

    ``outcome, n_lines, n_fact_rows, amount``, a row per outcome that occurs. Where keys repeat,
    the combination of rows that passes most tests counts, and ``n_fact_rows`` counts them all.
    Each table is reduced to a row per key before it is joined, from the offices up to the
    lines, so no key that occurs often multiplies rows or fills a task.
    """
    def chain(rows: DataFrame, key: str, ref: str, parents: DataFrame) -> DataFrame:
        """How many tests after its own the best row of each ``key`` passes, and its number of combinations."""
        joined = rows.groupBy(F.col(key).alias("key"), F.col(ref).alias("ref")).agg(F.count("*").alias("n"))
        joined = joined.where("key is not null").join(parents.select(F.col("key").alias("ref"), "passed", "ways"), "ref", "left")
        return joined.groupBy("key").agg(F.max(F.coalesce(F.col("passed") + 1, F.lit(0))).alias("passed"),
                                         F.sum(F.col("n") * F.coalesce("ways", F.lit(0))).alias("ways"))

    known = offices.where("office_id is not null").groupBy(F.col("office_id").alias("key")).agg(F.lit(0).alias("passed"), F.count("*").alias("ways"))
    known = chain(clients, "client_id", "sales_rep_employee_id", chain(employees, "employee_id", "office_id", known))
    dated = F.col("order_date").isNotNull()
    rows = (orders.where("order_id is not null").groupBy("order_id", "client_id", dated.alias("dated")).agg(F.count("*").alias("n"))
            .join(known.withColumnRenamed("key", "client_id"), "client_id", "left"))
    # 0 to 2: no client, sales rep or office; 3: all found but no date; 4: all found.
    found = F.coalesce(F.col("passed") + 1, F.lit(0))
    best = rows.groupBy("order_id").agg(F.max(F.when((found == 3) & F.col("dated"), 4).otherwise(found)).alias("best"),
                                        F.sum(F.when(F.col("dated"), F.col("n") * F.coalesce("ways", F.lit(0))).otherwise(0)).alias("ways"))
    lines = details.groupBy("order_id", "product_id").agg(F.count("*").alias("n_lines"), F.sum(F.col("price_one") * F.col("quantity")).alias("amount"))
    sold = products.where("product_id is not null").select("product_id", F.lit(True).alias("sold")).distinct()
    place = (F.when(F.col("best").isNull(), 0).when(F.col("best") < 3, F.col("best") + 1).when(F.col("sold").isNull(), 4)
             .when(F.col("best") == 3, 5).otherwise(6))
    tested = lines.join(best, "order_id", "left").join(sold, "product_id", "left").withColumn("place", place)
    loaded = F.when(F.col("place") == 6, F.col("n_lines") * F.col("ways")).otherwise(0)
    counted = tested.groupBy("place").agg(F.sum("n_lines").alias("n_lines"), F.sum(loaded).cast("long").alias("n_fact_rows"), F.sum("amount").alias("amount"))
    return counted.select(F.array(*[F.lit(x) for x in OUTCOMES])[F.col("place")].alias("outcome"), "n_lines", "n_fact_rows", "amount")


# --- constraints -------------------------------------------------------------------

def check_constraints(star: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Primary-key, not-null, foreign-key and length violations of a loaded star.

    ``target, column_name, rule, n_violations`` for every rule with at least
    one violation. One aggregation over each table covers its not-null and length
    rules; every key rule is one of its own.
    """
    meta = [r for r in star.collect() if r.target in tables]
    surrogate = {r.target: r.column_name for r in meta if r.role == "surrogate_key"}
    by_key = {v: k for k, v in surrogate.items()} | {"sk_order_time": by for by, sk in surrogate.items() if sk == "sk_time"}

    def found(target: str, column: str, rule: str, n: Column) -> Column:
        return F.struct(F.lit(target).alias("target"), F.lit(column).alias("column_name"),
                        F.lit(rule).alias("rule"), n.alias("n_violations"))

    parts = []
    for target, df in tables.items():
        counts = []
        for r in (r for r in meta if r.target == target):
            c = r.column_name
            if r.role in ("surrogate_key", "dimension_key"):
                counts.append(found(target, c, "not_null", F.count_if(F.col(c).isNull())))
            if r.max_length is not None and c in df.columns:
                too_long = F.char_length(F.col(c).cast("string")) > r.max_length
                counts.append(found(target, c, "length", F.count_if(too_long)))
            per_key = df.where(F.col(c).isNotNull()).groupBy(F.col(c).alias("_k")).count() if c in df.columns else None
            if r.role == "surrogate_key":
                repeated = per_key.where("count > 1").agg(found(target, c, "primary_key", F.count("*")).alias("x"))
                parts.append(repeated.select("x.*"))
            if r.role == "dimension_key" and c in by_key:
                # One row for each key before the join, however often the fact table has it.
                known = tables[by_key[c]].select(F.col(surrogate[by_key[c]]).alias("_k"))
                lost = F.coalesce(F.sum("count"), F.lit(0))
                orphans = per_key.join(known, "_k", "left_anti").agg(found(target, c, "foreign_key", lost).alias("x"))
                parts.append(orphans.select("x.*"))
        if counts:
            parts.append(df.agg(F.array(*counts).alias("x")).select(F.inline("x")))
    return reduce(DataFrame.unionByName, parts).where(F.col("n_violations") > 0)
