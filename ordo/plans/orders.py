"""The same set queries and checks bound to an order/line-item star schema.

Parts play courses, suppliers play rooms, orders play customers' bookings:
the operators are the generic ones of ``ordo.operators``; only the bindings
live here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordo.operators import setops
from ordo.sources.tables import load_tables

BRAND = "Brand#13"


def find_parts_most_suppliers(lineitem: DataFrame) -> DataFrame:
    """Parts shipped by the most distinct suppliers; a null part key is a group of its own."""
    return setops.argmax_distinct(lineitem, ["l_partkey"], ["l_suppkey"], "n_suppliers").select("l_partkey", "n_suppliers")


def find_order_pairs_same_suppliers(lineitem: DataFrame) -> DataFrame:
    """Pairs of orders whose non-empty supplier sets are equal, smaller order first."""
    lines = lineitem.where(F.col("l_orderkey").isNotNull() & F.col("l_suppkey").isNotNull())
    sets = setops.item_sets(lines, ["l_orderkey"], ["l_suppkey"], "suppliers")
    pairs = setops.equal_set_pairs(sets, ["l_orderkey"], "suppliers")
    return pairs.select(F.col("l_orderkey_a").alias("order_a"), F.col("l_orderkey_b").alias("order_b"))


def find_customers_covering_priorities(customer: DataFrame, orders: DataFrame) -> DataFrame:
    """Customers with orders of every priority the lowest-numbered ordering customer used."""
    first = orders.agg(F.min("o_custkey").alias("o_custkey"))
    divisor = (
        orders.join(F.broadcast(first), "o_custkey", "left_semi")
        .where(F.col("o_orderpriority").isNotNull())
        .select("o_orderpriority")
    )
    candidates = customer.select(F.col("c_custkey").alias("o_custkey")).distinct()
    found = setops.relational_division(candidates, orders, divisor, ["o_custkey"], ["o_orderpriority"])
    return found.select(F.col("o_custkey").alias("c_custkey"))


def find_suppliers_with_two_part_names(lineitem: DataFrame, part: DataFrame, supplier: DataFrame, brand: str = BRAND, k: int = 2) -> DataFrame:
    scoped = part.where(F.col("p_brand") == brand).select(F.col("p_partkey").alias("l_partkey"), "p_name")
    shipped = lineitem.select("l_suppkey", "l_partkey").join(scoped, "l_partkey", "inner").where(F.col("p_name").isNotNull())
    qualified = setops.at_least_k_distinct(shipped, ["l_suppkey"], ["p_name"], k).select(F.col("l_suppkey").alias("s_suppkey"))
    return supplier.join(qualified, "s_suppkey", "left_semi").select("s_suppkey", "s_name")


def find_lineitem_key_repeats(lineitem: DataFrame) -> DataFrame:
    """(l_orderkey, l_linenumber) values held by several rows or with a null part; nulls group together."""
    has_null = F.col("l_orderkey").isNull() | F.col("l_linenumber").isNull()
    return (
        lineitem.groupBy("l_orderkey", "l_linenumber")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .withColumn("has_null", has_null)
        .where((F.col("n_rows") > 1) | F.col("has_null"))
    )


def find_orders_without_lines(orders: DataFrame, lineitem: DataFrame, customer: DataFrame) -> DataFrame:
    lines = lineitem.select(F.col("l_orderkey").alias("o_orderkey"))
    no_lines = orders.join(lines, "o_orderkey", "left_anti").select(F.lit("order_without_line").alias("rule"), F.col("o_orderkey").alias("id"))
    ordering = orders.select(F.col("o_custkey").alias("c_custkey"))
    no_orders = customer.join(ordering, "c_custkey", "left_anti").select(F.lit("customer_without_order").alias("rule"), F.col("c_custkey").alias("id"))
    return no_lines.unionByName(no_orders)


def find_line_nation_mismatch(lineitem: DataFrame, orders: DataFrame, customer: DataFrame, supplier: DataFrame) -> DataFrame:
    """Lines whose supplier's nation differs from the ordering customer's (a null counts as different)."""
    o = orders.select(F.col("o_orderkey").alias("l_orderkey"), "o_custkey")
    c = customer.select(F.col("c_custkey").alias("o_custkey"), "c_nationkey")
    s = supplier.select(F.col("s_suppkey").alias("l_suppkey"), "s_nationkey")
    joined = lineitem.select("l_orderkey", "l_linenumber", "l_suppkey").join(o, "l_orderkey").join(c, "o_custkey").join(s, "l_suppkey")
    differs = F.col("c_nationkey").isNull() | F.col("s_nationkey").isNull() | (F.col("c_nationkey") != F.col("s_nationkey"))
    return joined.where(differs).select("l_orderkey", "l_linenumber", "c_nationkey", "s_nationkey")


def find_supplier_day_clashes(lineitem: DataFrame) -> DataFrame:
    """Suppliers booked twice on one shipping day and slot (line number mod 4)."""
    booked = lineitem.select("l_suppkey", F.to_date("l_shipdate").alias("day"), (F.col("l_linenumber") % 4).alias("slot"))
    return booked.groupBy("l_suppkey", "day", "slot").agg(F.count(F.lit(1)).alias("n_rows")).where(F.col("n_rows") >= 2)


# ---------------------------------------------------------------- jobs over (spark, root)

def parts_most_suppliers(spark: SparkSession, root: str) -> DataFrame:
    return find_parts_most_suppliers(load_tables(spark, root, ("lineitem",), declared=False)["lineitem"])


def order_pairs_same_suppliers(spark: SparkSession, root: str) -> DataFrame:
    return find_order_pairs_same_suppliers(load_tables(spark, root, ("lineitem",), declared=False)["lineitem"])


def customers_covering_priorities(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root, ("customer", "orders"), declared=False)
    return find_customers_covering_priorities(t["customer"], t["orders"])


def suppliers_with_two_part_names(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root, ("lineitem", "part", "supplier"), declared=False)
    return find_suppliers_with_two_part_names(t["lineitem"], t["part"], t["supplier"])


def lineitem_key_repeats(spark: SparkSession, root: str) -> DataFrame:
    return find_lineitem_key_repeats(load_tables(spark, root, ("lineitem",), declared=False)["lineitem"])


def orders_without_lines(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root, ("orders", "lineitem", "customer"), declared=False)
    return find_orders_without_lines(t["orders"], t["lineitem"], t["customer"])


def line_nation_mismatch(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root, ("lineitem", "orders", "customer", "supplier"), declared=False)
    return find_line_nation_mismatch(t["lineitem"], t["orders"], t["customer"], t["supplier"])


def supplier_day_clashes(spark: SparkSession, root: str) -> DataFrame:
    return find_supplier_day_clashes(load_tables(spark, root, ("lineitem",), declared=False)["lineitem"])
