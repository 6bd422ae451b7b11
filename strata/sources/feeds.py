"""The retail source feeds as delivered: customers, products, order lines and regions.

Every feed is a Parquet dataset named after the feed inside one source folder; rows
carry ``batch_id``, the quarterly delivery that brought them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.sources.rescue import text_to_number

CUSTOMERS = "shopper_feed"
PRODUCTS = "product_feed"
PRODUCTS_V2 = "product_feed_v2"
ORDERS = "order_feed"
REGIONS = "regions"

# Columns of a product change, the union of both product feed layouts.
PRODUCT_CHANGE_SCHEMA = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("brand", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("description", T.StringType()),
        T.StructField("weight_grams", T.IntegerType()),
        T.StructField("updated_at", T.TimestampType()),
        T.StructField("batch_id", T.IntegerType()),
    ]
)

# Tracked attributes of a product version.
PRODUCT_TRACKED = ["product_name", "brand", "category", "price", "description", "weight_grams"]

FEED_RANK = "feed_rank"

# A product change that remembers which feed layout brought it.
RANKED_CHANGE_SCHEMA = T.StructType([*PRODUCT_CHANGE_SCHEMA.fields, T.StructField(FEED_RANK, T.IntegerType())])


def feed_path(source_dir: str, feed: str) -> str:
    return f"{source_dir.rstrip('/')}/{feed}.parquet"


def read_feed(spark: SparkSession, source_dir: str, feed: str) -> DataFrame:
    return spark.read.parquet(feed_path(source_dir, feed))


def product_changes(spark: SparkSession, source_dir: str, with_feed_rank: bool = False) -> DataFrame:
    """Both product feeds as one change log in :data:`PRODUCT_CHANGE_SCHEMA`.

    The later layout sends ``price`` as typed text: it becomes a double when the text,
    ignoring surrounding spaces, is a decimal number, else NULL.  Columns one layout
    lacks are NULL.  With ``with_feed_rank`` a ``feed_rank`` column (0 for the later
    layout, 1 for the first) lets ties prefer the later layout.
    """
    v1 = read_feed(spark, source_dir, PRODUCTS)
    v2 = read_feed(spark, source_dir, PRODUCTS_V2)
    v1 = v1.withColumn("weight_grams", F.lit(None).cast("int"))
    if with_feed_rank:
        v1 = v1.withColumn(FEED_RANK, F.lit(1))
    v2 = v2.withColumn("price", text_to_number(F.col("price"), T.DoubleType())).withColumn(
        "description", F.lit(None).cast("string")
    )
    if with_feed_rank:
        v2 = v2.withColumn(FEED_RANK, F.lit(0))
    cols = [*PRODUCT_CHANGE_SCHEMA.fieldNames(), *([FEED_RANK] if with_feed_rank else [])]
    return v1.select(*cols).unionByName(v2.select(*cols))


def product_tie_order(with_feed_rank: bool) -> list[Column]:
    """Which of two product changes with one key and time wins: the later delivery,
    then the later feed layout, then a fixed order of the values (ties are copies)."""
    order = [F.col("batch_id").desc_nulls_last()]
    if with_feed_rank:
        order.append(F.col(FEED_RANK).asc())
    order += [F.col(c).asc_nulls_last() for c in PRODUCT_TRACKED]
    return order
