"""Loading the shop extracts into tables that keep the declared rules.

Each table is loaded as if its rows were inserted one by one in ascending id.
A row that breaks a rule is refused whole and set aside with its reasons, so an
email it names stays free and orders that refer to it are refused in turn.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.sources.sinks import Tables

LONGEST = 100


def _broken(not_null: list[str], limited: list[str]) -> Column:
    """The rules on single columns that a row breaks, as ``column rule``."""
    rules = [F.when(F.col(c).isNull(), f"{c} not_null") for c in not_null]
    rules += [F.when(F.length(c) > LONGEST, f"{c} max_length_{LONGEST}") for c in limited]
    return F.array_compact(F.array(*rules))


def _and(broken: Column, reason: str) -> Column:
    return F.when(broken, F.array_append("reasons", F.lit(reason))).otherwise(F.col("reasons"))


def judged_users(users: DataFrame) -> DataFrame:
    """`users` with ``reasons``.  The first row that breaks no other rule takes an email; later ones repeat it."""
    rows = users.withColumn("reasons", _broken(["name", "email"], ["name", "email"]))
    taken = rows.where(F.size("reasons") == 0).groupBy("email").agg(F.min("id").alias("_holder"))
    return rows.join(taken, "email", "left").withColumn("reasons", _and(F.col("id") > F.col("_holder"), "email unique")).select(rows.columns)


def judged_products(products: DataFrame) -> DataFrame:
    """`products` with ``reasons``."""
    return products.withColumn("reasons", _broken(["name", "price", "stock"], ["name"]))


def judged_orders(orders: DataFrame, users: DataFrame, products: DataFrame) -> DataFrame:
    """`orders` with ``reasons``, given the accepted `users` and `products`; an order may name none of either."""
    rows = orders.withColumn("reasons", _broken(["quantity"], []))
    columns = rows.columns
    for key, parents in (("user_id", users), ("product_id", products)):
        known = parents.select(F.col("id").alias(key), F.lit(True).alias("_known"))
        unknown = F.col(key).isNotNull() & F.col("_known").isNull()
        rows = rows.join(known, key, "left").withColumn("reasons", _and(unknown, f"{key} foreign_key")).select(columns)
    return rows


def load_shop_tables(users: DataFrame, products: DataFrame, orders: DataFrame, staging: Tables, sink: Tables) -> DataFrame:
    """Writes the accepted rows of each table to `sink`, and the refused ones as ``refused_<table>``.

    Returns (table_name, id, reasons) of every refused row, reasons in ascending
    order.  Rows are judged once, into `staging`, so both parts of a table come
    from the same verdicts.  Ids are unique and not NULL in every table.
    """
    spark = users.sparkSession

    def load(name: str, judged: DataFrame) -> None:
        staging.write(judged.withColumn("reasons", F.array_sort("reasons")), name)
        rows = staging.read(spark, name)
        sink.write(rows.where(F.size("reasons") == 0).drop("reasons"), name)
        sink.write(rows.where(F.size("reasons") > 0), f"refused_{name}")

    load("shop_users", judged_users(users))
    load("products", judged_products(products))
    load("shop_orders", judged_orders(orders, sink.read(spark, "shop_users"), sink.read(spark, "products")))
    refused = [
        sink.read(spark, f"refused_{t}").select(F.lit(t).alias("table_name"), "id", "reasons") for t in ("shop_users", "products", "shop_orders")
    ]
    return reduce(DataFrame.unionByName, refused)
