"""Taco menu and order lines: totals, grouping by price and kind, keyed records.

``menu`` has one row per ``kind`` with its list ``price``;
``taco_order_lines`` has one row per taco in an order (``order_id``,
``line_no``, ``kind`` as typed at the till, ``price`` charged).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from callgrid.operators import aggregates, joins
from callgrid.operators.shaping import key_by, map_values
from callgrid.plans.notes import Notes
from callgrid.sources.tables import read_table

# The price looked up in the menu by default.
DEFAULT_PRICE = 2.25


def menu(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_dir, "menu")


def order_lines(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_dir, "taco_order_lines")


def menu_total_price(spark: SparkSession, table_dir: str) -> DataFrame:
    """Sum of all non-null menu prices, 0.0 when there is nothing to add."""
    return aggregates.total(menu(spark, table_dir), "price")


def order_total_price(spark: SparkSession, table_dir: str) -> DataFrame:
    """Sum of all non-null order line prices, 0.0 when there is nothing to add."""
    return aggregates.total(order_lines(spark, table_dir), "price")


def kinds_by_price(menu_df: DataFrame) -> DataFrame:
    """Menu kinds gathered by exact price: ``price, n_kinds, kinds`` (sorted)."""
    grouped = aggregates.collect_by(menu_df, "price", "kind", name="kinds", count_name="n_kinds")
    return grouped.select("price", "n_kinds", "kinds")


def menu_by_price(spark: SparkSession, table_dir: str) -> DataFrame:
    """Menu kinds gathered by equal price; null price a group of its own."""
    return kinds_by_price(menu(spark, table_dir))


def menu_at_price(spark: SparkSession, table_dir: str, price: float = DEFAULT_PRICE) -> DataFrame:
    """Menu rows with exactly ``price``; no rows when none has it."""
    return menu(spark, table_dir).where(F.col("price") == F.lit(float(price)))


def keyed_lines(lines: DataFrame) -> DataFrame:
    """Each order line's kind paired with the line as a record ``line``."""
    return key_by(lines, "kind", ["kind", "price"], "line")


def key_order_lines_by_kind(spark: SparkSession, table_dir: str) -> DataFrame:
    """``kind`` and the whole line as ``struct<kind, price>``."""
    return keyed_lines(order_lines(spark, table_dir))


def map_order_values(spark: SparkSession, table_dir: str) -> DataFrame:
    """Keyed order lines with each value replaced by its kind field."""
    return map_values(key_order_lines_by_kind(spark, table_dir), "kind", F.col("line.kind"))


def kind_counts_in_orders(spark: SparkSession, table_dir: str) -> DataFrame:
    """Order lines per kind as typed; null kind a group of its own."""
    return aggregates.count_by(order_lines(spark, table_dir), "kind", name="n_lines")


def order_totals_per_order(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per order: its lines and the sum of its non-null prices (0.0 if none)."""
    return order_lines(spark, table_dir).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.coalesce(F.sum("price"), F.lit(0.0)).alias("total"),
    )


def order_lines_not_on_menu(spark: SparkSession, table_dir: str) -> DataFrame:
    """Order lines whose kind matches no menu kind exactly; null kinds included."""
    return joins.unmatched(order_lines(spark, table_dir), menu(spark, table_dir), "kind").select(
        "order_id", "line_no", "kind", "price")


def kind_price_counts_in_orders(spark: SparkSession, table_dir: str) -> DataFrame:
    """Order lines per kind as typed and price; stays small however many lines there are."""
    return aggregates.value_counts_by(order_lines(spark, table_dir), "kind", "price")


def menu_key(kind: str | Column) -> Column:
    """A kind without surrounding spaces and in capitals, as typed and stored kinds are matched."""
    return F.upper(F.trim(kind))


def kinds_ordered_together(spark: SparkSession, table_dir: str) -> DataFrame:
    """How many orders hold both of two kinds, and how that compares with chance (``lift``).

    Kinds are made distinct per order first, so an order has at most as many as there are
    kinds, and each pair once.
    """
    lines = order_lines(spark, table_dir).select("order_id", menu_key("kind").alias("kind"))
    orders = lines.groupBy("order_id").agg(F.sort_array(
        F.collect_set(F.when(F.col("kind") != "", F.col("kind")))).alias("kinds"))
    first = orders.select("kinds", F.posexplode("kinds").alias("place", "kind_a"))
    pairs = (first.select("kind_a", F.explode(F.slice("kinds", F.col("place") + 2, F.size("kinds"))).alias("kind_b"))
             .groupBy("kind_a", "kind_b").agg(F.count(F.lit(1)).alias("n_orders")))
    held = orders.select(F.explode("kinds").alias("kind")).groupBy("kind").agg(F.count(F.lit(1)).alias("n"))
    n_all = orders.agg(F.count(F.lit(1)).alias("n_all"))
    a = held.select(F.col("kind").alias("kind_a"), F.col("n").alias("n_a"))
    b = held.select(F.col("kind").alias("kind_b"), F.col("n").alias("n_b"))
    chance = F.col("n_a").cast("double") * F.col("n_b")
    # One row with the number of orders goes to every pair.
    return pairs.join(a, "kind_a").join(b, "kind_b").join(F.broadcast(n_all)).select(
        "kind_a", "kind_b", "n_orders", (F.col("n_orders") * F.col("n_all") / chance).alias("lift"))


def sales_by_menu_row(menu_df: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines, orders, revenue and lines below the list price, per menu row.

    A line counts for every menu row that it matches by ``menu_key``.  Menu rows without
    sales have zeros; a row with a null kind has the lines that match none, if there are any.
    """
    listed = menu_df.select(menu_key("kind").alias("key"), F.col("kind").alias("menu_kind"),
                            F.col("price").alias("list_price"))
    sold = lines.select("order_id", "price", menu_key("kind").alias("key")).join(listed, "key", "left")
    sales = sold.groupBy(F.col("menu_kind").alias("kind")).agg(
        F.count(F.lit(1)).alias("n_lines"), F.count_distinct("order_id").alias("n_orders"),
        F.coalesce(F.sum("price"), F.lit(0.0)).alias("revenue"),
        F.count_if(F.col("price") < F.col("list_price")).alias("n_below_list"))
    unsold = menu_df.select("kind").join(sales, "kind", "left_anti").select(
        "kind", *(F.lit(0).cast(t).alias(c) for c, t in sales.dtypes[1:]))
    return sales.unionByName(unsold)


def menu_sales_report(spark: SparkSession, table_dir: str) -> DataFrame:
    """Sales per menu kind from order lines as typed at the till, unmatched lines in a row of their own."""
    return sales_by_menu_row(menu(spark, table_dir), order_lines(spark, table_dir))


def prices_by_kind(lines: DataFrame) -> DataFrame:
    """Per kind: every line's price in one sorted array (nulls first) and its length.

    Lines are first counted per (kind, price), so the shuffle carries one row
    per task and distinct price however many lines a kind has; the arrays
    are rebuilt from those counts at the end.
    """
    counts = aggregates.value_counts_by(lines, "kind", "price")
    return aggregates.expand_value_counts(counts, "kind", "price", name="prices",
                                          count_name="n_lines")


def run_taco_order_notes(menu_df: DataFrame, lines: DataFrame) -> Notes:
    """Menu and order totals, menu grouped by price, lines mapped to their kind and gathered by it.

    The result has the prices of every line per kind; grouped and mapped rows are previews.
    """
    notes = Notes(result=prices_by_kind(lines))
    notes.add("menu total", aggregates.total(menu_df, "price").first()[0])
    notes.add("menu by price", kinds_by_price(menu_df))
    notes.add("menu at default price", menu_df.where(F.col("price") == DEFAULT_PRICE))
    notes.add("order total", aggregates.total(lines, "price").first()[0])
    notes.add("lines mapped to kind", map_values(keyed_lines(lines), "kind", F.col("line.kind")))
    return notes


def taco_order_notes(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every line's price per kind as typed, after the menu and order walk-through."""
    return run_taco_order_notes(menu(spark, table_dir), order_lines(spark, table_dir)).result
