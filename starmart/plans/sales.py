"""Shop sales: orders priced by the product catalogue, and the reports built on them.

Money stays exact: quantity (int) times price (decimal(10,2)) is decimal(21,2),
sums are decimal(31,2), and rounding to two places (half-up) gives decimal(32,2).
The join to products is an inner equi-join; Catalyst picks a broadcast hash join
when the catalogue's measured size is under the broadcast threshold and a
sort-merge join otherwise, and adaptive execution splits skewed product keys.
All grouped sums are partial-then-final aggregations, so a hot product is
combined on the map side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def price_orders(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Each order with a known product, its name, unit price and exact line amount."""
    o = orders.alias("o")
    p = products.alias("p")
    return o.join(p, F.col("o.product_id") == F.col("p.id"), "inner").select(
        F.col("o.id").alias("id"),
        F.col("o.user_id").alias("user_id"),
        F.col("o.product_id").alias("product_id"),
        F.col("o.quantity").alias("quantity"),
        F.col("o.created_at").alias("created_at"),
        F.col("p.name").alias("product_name"),
        F.col("p.price").alias("price"),
        (F.col("o.quantity") * F.col("p.price")).alias("line_amount"),
    )


def sales_totals(priced: DataFrame, keys: list) -> DataFrame:
    """Sum of quantity and of quantity x price per `keys`."""
    return priced.groupBy(*keys).agg(
        F.sum("quantity").alias("total_order_quantity"),
        F.sum("line_amount").alias("total_order_spent"),
    )


def sales_report(orders: DataFrame, products: DataFrame, grain: str = "timestamp") -> DataFrame:
    """Quantity and money spent per order time (or day) and product, sorted by time then product.

    ``grain='timestamp'`` groups by the exact created_at; ``grain='day'`` by its UTC date.
    """
    priced = price_orders(orders, products)
    if grain == "day":
        name, when = "order_day", F.to_date("created_at")
    elif grain == "timestamp":
        name, when = "order_date", F.col("created_at")
    else:
        raise ValueError(f"unknown grain {grain!r}")
    report = sales_totals(priced, [when.alias(name), F.col("product_id"), F.col("product_name")])
    return report.select(
        name, "product_id", "product_name", "total_order_quantity",
        F.round("total_order_spent", 2).alias("total_order_spent"),
    ).orderBy(F.col(name).asc_nulls_first(), F.col("product_id").asc_nulls_first())


def product_sales_totals(priced: DataFrame) -> DataFrame:
    """All-time orders, units and revenue per product with at least one order."""
    return priced.groupBy("product_id").agg(
        F.first("product_name").alias("product_name"),
        F.count(F.lit(1)).alias("orders"),
        F.sum("quantity").alias("quantity"),
        F.sum("line_amount").alias("revenue"),
    )


def top_products_by_revenue(totals: DataFrame, n: int = 10) -> DataFrame:
    """The `n` products with the highest revenue, ties by product id; a top-k over per-product totals."""
    ranked = totals.orderBy(F.col("revenue").desc(), F.col("product_id").asc()).limit(n)
    w = Window.orderBy(F.col("revenue").desc(), F.col("product_id").asc())
    return ranked.select(
        F.row_number().over(w).alias("rank"), "product_id", "product_name", "revenue", "quantity"
    )


def customer_spend_summary(priced: DataFrame, users: DataFrame) -> DataFrame:
    """Per buyer: orders, units, money spent, first and last order, with the account's name and email."""
    per_user = priced.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("quantity").alias("quantity"),
        F.sum("line_amount").alias("spent"),
        F.min("created_at").alias("first_order_at"),
        F.max("created_at").alias("last_order_at"),
    )
    accounts = users.select(F.col("id").alias("user_id"), "name", "email")
    return per_user.join(accounts, "user_id", "left").select(
        "user_id", "name", "email", "orders", "quantity", "spent", "first_order_at", "last_order_at"
    )


def monthly_revenue(priced: DataFrame) -> DataFrame:
    """Orders, units and revenue per calendar month (UTC)."""
    return priced.groupBy(F.year("created_at").alias("year"), F.month("created_at").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("quantity").alias("quantity"),
        F.sum("line_amount").alias("revenue"),
    )


def dropped_orders(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Orders the report leaves out: a NULL product id, or one no product has."""
    known = products.select(F.col("id").alias("_pid"))
    unknown = orders.where(F.col("product_id").isNotNull()).join(
        known, orders["product_id"] == known["_pid"], "left_anti"
    )
    null_product = orders.where(F.col("product_id").isNull())
    cols = ["id", "user_id", "product_id", "quantity", "created_at"]
    return null_product.select(*cols, F.lit("null_product").alias("reason")).unionByName(
        unknown.select(*cols, F.lit("unknown_product").alias("reason"))
    )


def stock_vs_demand(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Every product with its stock, units ordered and shortfall (ordered minus stock when positive)."""
    demand = orders.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.sum("quantity").alias("ordered")
    )
    p = products.select(F.col("id").alias("product_id"), F.col("name").alias("product_name"), "stock")
    out = p.join(demand, "product_id", "left").withColumn("ordered", F.coalesce("ordered", F.lit(0).cast("bigint")))
    return out.select(
        "product_id", "product_name", "stock", "ordered",
        F.greatest(F.col("ordered") - F.col("stock"), F.lit(0)).cast("bigint").alias("shortfall"),
    )


def rolling_product_revenue(priced: DataFrame, days: int = 7) -> DataFrame:
    """Per product and order day: that day's revenue and revenue over the trailing `days` calendar days.

    Orders are first reduced to one row per (product, day), so the window
    partition of even the hottest product holds at most one row per day.
    """
    daily = priced.groupBy("product_id", F.to_date("created_at").alias("order_day")).agg(
        F.sum("line_amount").alias("day_revenue")
    )
    w = Window.partitionBy("product_id").orderBy(F.unix_date("order_day")).rangeBetween(-(days - 1), 0)
    return daily.select("product_id", "order_day", "day_revenue", F.sum("day_revenue").over(w).cast("decimal(31,2)").alias(f"revenue_{days}d"))


def revenue_rollup(priced: DataFrame) -> DataFrame:
    """Revenue by product and day, per-product subtotals and a grand total, labelled by level."""
    r = priced.withColumn("order_day", F.to_date("created_at")).rollup("product_id", "order_day").agg(
        F.sum("quantity").alias("quantity"),
        F.sum("line_amount").alias("revenue"),
        F.grouping_id().alias("_gid"),
    )
    level = F.when(F.col("_gid") == 0, "detail").when(F.col("_gid") == 1, "product").otherwise("total")
    return r.select(level.alias("level"), "product_id", "order_day", "quantity", "revenue")


def new_vs_returning_buyers(orders: DataFrame) -> DataFrame:
    """Per month: distinct buyers, those in their first month, and returning ones."""
    month_index = F.year("created_at") * 12 + F.month("created_at") - 1
    buyer_months = (
        orders.where(F.col("user_id").isNotNull())
        .select("user_id", month_index.alias("m"))
        .distinct()
    )
    first = F.min("m").over(Window.partitionBy("user_id"))
    flagged = buyer_months.withColumn("is_new", F.col("m") == first)
    out = flagged.groupBy("m").agg(F.count(F.lit(1)).alias("buyers"), F.count_if("is_new").alias("new_buyers"))
    return out.select(
        F.floor(F.col("m") / 12).cast("int").alias("year"),
        (F.col("m") % 12 + 1).cast("int").alias("month"),
        "buyers", "new_buyers",
        (F.col("buyers") - F.col("new_buyers")).alias("returning_buyers"),
    )
