"""Silver layer: enriched snapshots of bronze, replaced in full on every run."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.catalog import define_discount_function, discount_call
from strata.functions.text import email_domain, full_name
from strata.functions.times import order_year, parse_order_time
from strata.session import run_together
from strata.sources.rescue import RESCUED
from strata.sources.tables import Lakehouse, publish, read_path

log = logging.getLogger(__name__)


def customers(bronze: DataFrame) -> DataFrame:
    """Customers with ``domain`` and ``fullname``; name parts and rescued data dropped."""
    return (
        bronze.drop(RESCUED)
        .withColumn("domain", email_domain("email"))
        .withColumn("fullname", full_name("first_name", "last_name"))
        .drop("first_name", "last_name")
    )


def orders(bronze: DataFrame) -> DataFrame:
    """Order lines with ``order_date`` as a timestamp and its calendar ``Year``."""
    return (
        bronze.drop(RESCUED)
        .withColumn("order_date", parse_order_time("order_date"))
        .withColumn("Year", order_year("order_date"))
    )


def products(bronze: DataFrame, discount_function: str) -> DataFrame:
    """Products with ``discounted_price`` from the catalog discount function."""
    return bronze.drop(RESCUED).withColumn("discounted_price", discount_call(discount_function))


def regions(bronze: DataFrame) -> DataFrame:
    """Regions as landed, without the rescued column."""
    return bronze.drop(RESCUED)


def discount_function_name(lake: Lakehouse) -> str:
    return f"{lake.database('silver')}.discount_func"


def publish_silver(spark: SparkSession, lake: Lakehouse, name: str, rows: DataFrame) -> DataFrame:
    """Publish the next version of silver table ``name`` and read it back.

    The version before stays intact until the new one is complete; new columns show up by name.

    The stored row count is reported in the log (a count over Parquet reads only file
    metadata).
    """
    table = lake.table("silver", name)
    stored = read_path(spark, publish(spark, rows, table, lake.path("silver", name)))
    log.info("%s holds %d rows", table, stored.count())
    return stored


def build_all(spark: SparkSession, lake: Lakehouse, bronze: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Build every silver table from its bronze dataset, all at once; returns each table read back."""
    lake.create_layers(spark, ["silver"])
    discount = define_discount_function(spark, discount_function_name(lake))
    builders = {
        "customers": lambda df: customers(df),
        "orders": lambda df: orders(df),
        "products": lambda df: products(df, discount),
        "regions": lambda df: regions(df),
    }
    rows = {name: builders[name](df) for name, df in bronze.items()}
    stored = run_together(spark, *[partial(publish_silver, spark, lake, name, df) for name, df in rows.items()])
    return dict(zip(rows, stored))


def silver_row_count(df: DataFrame) -> DataFrame:
    """One row, ``row_count``: the rows stored, each repeat counted."""
    return df.agg(F.count(F.lit(1)).alias("row_count"))
