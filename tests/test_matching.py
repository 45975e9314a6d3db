"""Schema matching reproduces the known mapping of the shop schema."""

from __future__ import annotations

from pyspark.sql import functions as F

from starloader.operators import matching as M
from starloader.plans.warehouse_jobs import StarLoad
from starloader.sources.tables import read_table

# The shop's source tables and columns, in catalog order.
SHOP = {
    "clients": ["client_id", "client_name", "last_name", "first_name", "phone", "address_line_1", "address_line_2",
                "city", "state", "zip_code", "country", "sales_rep_employee_id", "credit_limit"],
    "employees": ["employee_id", "last_name", "first_name", "extension", "email", "office_id", "reports_to",
                  "job_name"],
    "offices": ["office_id", "city", "phone", "address_line_1", "address_line_2", "state", "country", "zip_code",
                "territory"],
    "orderdetails": ["order_id", "product_id", "quantity", "price_one", "order_line"],
    "orders": ["order_id", "order_date", "required_date", "shipped_date", "status", "comments", "client_id"],
    "payments": ["client_id", "check_id", "payment_date", "amount"],
    "productlines": ["product_line", "text_description"],
    "products": ["product_id", "product_name", "product_line", "product_scale", "supplier", "description", "stock",
                 "price", "MSRP"],
}
KEYS = [
    ("orderdetails", "order_id", "orders", "order_id"),
    ("orderdetails", "product_id", "products", "product_id"),
    ("orders", "client_id", "clients", "client_id"),
    ("payments", "client_id", "clients", "client_id"),
    ("clients", "sales_rep_employee_id", "employees", "employee_id"),
    ("employees", "office_id", "offices", "office_id"),
    ("products", "product_line", "productlines", "product_line"),
]
GOLDEN = {
    ("fact_table", "fact"): ["orderdetails"],
    ("fact_table", "measure"): ["price_one", "quantity"],
    ("dim_client", "main"): ["clients"],
    ("dim_client", "related"): ["orders", "payments"],
    ("dim_employee", "main"): ["employees"],
    ("dim_office", "main"): ["offices"],
    ("dim_product", "main"): ["products"],
    ("dim_product", "related"): ["productlines"],
}


def _as_dict(rows):
    out = {}
    for r in sorted(rows, key=lambda r: (r.target, r.role, r.position, r.name)):
        out.setdefault((r.target, r.role), []).append(r.name)
    return out


def test_shop_catalog_gives_known_mapping(spark, small_dir):
    cols = [("shop", t, pos, c, i + 1, None) for pos, (t, cs) in enumerate(SHOP.items()) for i, c in enumerate(cs)]
    columns = spark.createDataFrame(cols, "catalog string, table_name string, table_pos int, column_name string, "
                                          "ordinal int, data_type string")
    fks = spark.createDataFrame([("shop", f"fk{i}", c, cc, p, pc, 1) for i, (c, cc, p, pc) in enumerate(KEYS)],
                                "catalog string, constraint_name string, child_table string, child_column string, "
                                "parent_table string, parent_column string, ordinal int")
    star = read_table(spark, small_dir, "star_columns")
    assert _as_dict(M.star_mapping(columns, fks, star).collect()) == GOLDEN
    tree = {r.table_name: r.depth for r in
            M.schema_tree(fks, spark.createDataFrame([("shop", "orderdetails")], "catalog string, root string")).collect()}
    assert tree == {"orderdetails": 0, "orders": 1, "products": 1, "clients": 2, "productlines": 2,
                    "employees": 3, "payments": 3, "offices": 4}
    mapping = M.star_mapping(columns, fks, star).checkpoint()
    lineage = {(r.target, r.column_name): r.source_table for r in M.column_lineage(mapping, columns, fks, star).collect()}
    for (target, column), source in lineage.items():
        tables = [t for role in ("fact", "main", "related") for t in GOLDEN.get((target, role), [])]
        usable = [t for t in tables if t == tables[0] or any(k[0] == t and k[2] == tables[0] for k in KEYS)]
        assert source == next((t for t in usable if column in SHOP[t]), None), (target, column)
    assert lineage["dim_client", "check_id"] == "payments" and lineage["dim_client", "employee_id"] is None
    assert {t for t, _ in lineage} == {t for t, _ in GOLDEN}


def test_lake_catalog_gives_known_mapping(spark, sf_dir):
    got = _as_dict(StarLoad(spark, sf_dir).mapping)
    assert got == GOLDEN


def test_cycles_and_self_references_visit_each_table_once(spark):
    fks = spark.createDataFrame(
        [("c", "k1", "a", "x", "b", "x", 1), ("c", "k2", "b", "y", "c", "y", 1), ("c", "k3", "c", "z", "a", "z", 1),
         ("c", "k4", "a", "p", "a", "q", 1), ("c", "k5", "d", "w", "e", "w", 1)],
        "catalog string, constraint_name string, child_table string, child_column string, parent_table string, "
        "parent_column string, ordinal int")
    tree = M.schema_tree(fks, spark.createDataFrame([("c", "a")], "catalog string, root string"))
    rows = {r.table_name: (r.depth, list(r.path)) for r in tree.collect()}
    assert rows == {"a": (0, ["a"]), "b": (1, ["a", "b"]), "c": (1, ["a", "c"])}
    cols = spark.createDataFrame([("c", "lonely", 0, "x", 1, None)],
                                 "catalog string, table_name string, table_pos int, column_name string, ordinal int, "
                                 "data_type string")
    comps = {r.table_name: (r.component, r.n_tables) for r in M.fk_components(cols, fks).collect()}
    assert comps["c"] == ("a", 3) and comps["e"] == ("d", 2) and comps["lonely"] == ("lonely", 1)
    assert M.join_keys(fks).where(F.col("table_a") == F.col("table_b")).count() == 0
