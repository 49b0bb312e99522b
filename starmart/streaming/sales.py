"""Running sales totals per product over the order stream.

The order stream is joined to the static product catalogue (a stream-static
inner join: orders with a NULL or unknown product drop out) and aggregated per
product in Spark's state store.  Each micro-batch emits the products whose
totals changed ("update" mode) into an update log; the checkpoint keeps the
totals and the read offsets, so a restart continues without counting an order
twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starmart.plans.sales import price_orders
from starmart.streaming.sinks import batch_writer, read_latest


def sales_totals_stream(orders: DataFrame, products: DataFrame) -> DataFrame:
    priced = price_orders(orders, products)
    return priced.groupBy("product_id").agg(
        F.first("product_name").alias("product_name"),
        F.count(F.lit(1)).alias("orders"),
        F.sum("quantity").alias("quantity"),
        F.sum("line_amount").alias("revenue"),
    )


def start_sales_totals(
    orders: DataFrame, products: DataFrame, out: str, checkpoint: str, available_now: bool = False
) -> StreamingQuery:
    w = sales_totals_stream(orders, products).writeStream.outputMode("update").option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.foreachBatch(batch_writer(out)).start()


def read_sales_totals(spark: SparkSession, out: str) -> DataFrame:
    return read_latest(spark, out, ["product_id"]).select("product_id", "product_name", "orders", "quantity", "revenue")
