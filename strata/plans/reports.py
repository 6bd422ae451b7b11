"""Reports over silver and gold: counts, rankings and star-schema aggregates."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.times import parse_order_time
from strata.operators.asof import as_of_lookup
from strata.operators.conform import conform_column
from strata.operators.dedup import latest_per_key
from strata.operators.keys import assign_dense_keys
from strata.plans.gold import CUSTOMER_SK, PRODUCT_SK
from strata.sources.rescue import text_to_number


def count_per_domain(customers: DataFrame, name: str = "total_customers", counted: str = "customer_id") -> DataFrame:
    """Rows with a non-NULL ``counted`` per mail domain; the NULL domain is a group too."""
    return customers.groupBy("domain").agg(F.count(counted).alias(name))


def positioned(df: DataFrame, by: str, label: str = "domain") -> DataFrame:
    """Number groups 1, 2, ... by ``by`` descending, then ``label`` ascending with NULL last.

    Positions are assigned without moving the groups into one task.
    """
    order = [F.col(by).desc(), F.col(label).asc_nulls_last()]
    ranked = assign_dense_keys(df, order, "position", 0)
    return ranked.select(F.col("position").cast("int").alias("position"), label, by)


def exact_sum(amount: F.Column) -> F.Column:
    """Sum money exactly in cents and return it as a double; NULL when nothing is summed."""
    return F.sum(amount.cast("decimal(18,2)")).cast("double")


def revenue_per(lines: DataFrame, *groups: str) -> DataFrame:
    """Order lines and revenue per group; NULLs form their own groups.

    The aggregate is partial before the shuffle, so a hot group costs one row per task.
    """
    return lines.groupBy(*groups).agg(F.count("*").alias("order_lines"), exact_sum(F.col("total_amount")).alias("revenue"))


def region_revenue(lines: DataFrame, regions: DataFrame) -> DataFrame:
    """Order lines and revenue by order year and the customer's sales region.

    A line without a known customer, a customer without a region and a region id missing from ``regions`` all give a
    NULL region name (the id is kept when known).  Names are looked up for the finished sums.
    """
    sums = revenue_per(lines, "Year", "region_id")
    names = regions.select(F.col("region_id").alias("__rid"), "region_name")
    named = sums.join(names, F.col("region_id") == F.col("__rid"), "left")
    return named.select("Year", "region_id", "region_name", "order_lines", "revenue")


def delivery_quality(order_lines: DataFrame, first_year: int = 2021) -> DataFrame:
    """Per delivery of order lines: how much of it is repeated, re-sent, late or unreadable.

    * ``repeated_in_delivery``: rows beyond the first of an exact repeat inside the delivery;
    * ``resent_unchanged``: rows whose content (every column but ``batch_id``) was already
      delivered by an earlier delivery;
    * ``late_lines``: rows whose order time falls before the delivery's own quarter
      (delivery 1 is the first quarter of ``first_year``);
    * ``unreadable_order_time``: rows whose order time is missing or not a time.

    Most lines occur once, so they are not counted per task first, which would hold them all in memory.  One sort
    puts equal content in order of delivery; each line is then judged by the first one and the one before it.
    """
    content = [c for c in order_lines.columns if c != "batch_id"]
    copies = Window.partitionBy(*content).orderBy("batch_id")
    place = {"__first": F.min("batch_id").over(copies), "__nth": F.row_number().over(copies), "__before": F.lag("batch_id").over(copies)}
    marked = order_lines.withColumns(place)
    again = (F.col("__nth") > 1) & F.col("__before").eqNullSafe(F.col("batch_id"))
    ts = parse_order_time("order_date")
    quarter_start = F.add_months(F.lit(f"{first_year}-01-01").cast("date"), (F.col("batch_id") - 1) * 3).cast("timestamp")
    return marked.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(again).alias("repeated_in_delivery"),
        F.count_if(F.col("__first") < F.col("batch_id")).alias("resent_unchanged"),
        F.count_if(ts < quarter_start).alias("late_lines"),
        F.count_if(ts.isNull()).alias("unreadable_order_time"),
    )


def orphan_fact_rows(fact: DataFrame) -> DataFrame:
    """Fact rows lacking a customer or a product key, and which is missing."""
    return fact.where(F.col(CUSTOMER_SK).isNull() | F.col(PRODUCT_SK).isNull()).select(
        "order_id",
        "customer_id",
        "product_id",
        "Year",
        F.col(CUSTOMER_SK).isNull().alias("missing_customer"),
        F.col(PRODUCT_SK).isNull().alias("missing_product"),
    )


def price_as_of_order(fact: DataFrame, history: DataFrame) -> DataFrame:
    """Each order line with the product version, and price, valid when it was ordered."""
    lines = fact.where(F.col("product_id").isNotNull() & F.col("order_date").isNotNull()).select(
        "order_id", "customer_id", "product_id", "order_date"
    )
    return as_of_lookup(
        lines,
        history,
        key="product_id",
        at="order_date",
        take=[("valid_from", "version_valid_from"), ("price", "price_at_order")],
    )


def top_lines_per_year(silver_orders: DataFrame, k: int = 10) -> DataFrame:
    """Each year's ``k`` largest order lines, ties at the edge included.

    Every (order_id, line_no) counts once, in its latest state.  The rank filter lets
    Spark keep at most the top ``k`` (with ties) per year in each task before the
    shuffle, so a year's lines never meet in one task.
    """
    latest = latest_per_key(
        silver_orders,
        ["order_id", "line_no"],
        [F.col("updated_at").desc_nulls_last(), F.col("batch_id").desc_nulls_last()],
    )
    lines = latest.where(F.col("Year").isNotNull() & F.col("total_amount").isNotNull())
    w = Window.partitionBy("Year").orderBy(F.col("total_amount").desc())
    return (
        lines.withColumn("rank", F.rank().over(w))
        .where(F.col("rank") <= k)
        .select("Year", F.col("rank").cast("int").alias("rank"), "order_id", "line_no", "customer_id", "total_amount")
    )


def customer_retention(fact: DataFrame) -> DataFrame:
    """Customers of each starting quarter who order again in later quarters.

    A customer's cohort is the quarter of the earliest order.  A customer's quarters are gathered as a
    set, which partial aggregation keeps short however often a customer orders.
    """
    ordered = fact.where("customer_id IS NOT NULL AND order_date IS NOT NULL")
    quarters = ordered.groupBy("customer_id").agg(
        F.collect_set(F.trunc(F.col("order_date").cast("date"), "quarter")).alias("quarters")
    )
    active = quarters.select(F.array_min("quarters").alias("cohort_quarter"), F.explode("quarters").alias("quarter"))
    since = (F.months_between("quarter", "cohort_quarter") / 3).cast("int")
    counts = active.groupBy("cohort_quarter", since.alias("quarters_since")).agg(F.count("*").alias("customers"))
    first = F.max(F.when(F.col("quarters_since") == 0, F.col("customers")))
    sized = counts.withColumn("cohort_size", first.over(Window.partitionBy("cohort_quarter")))
    return sized.withColumn("retention", F.col("customers") / F.col("cohort_size"))


def products_bought_together(fact: DataFrame) -> DataFrame:
    """Every pair of products that share an order, and how much more often than chance.

    Pairs are formed inside one order, whose few lines bound them, and counted before the shuffle, so a
    product in very many orders costs one row per partner and task.
    """
    orders = fact.where("product_id IS NOT NULL").groupBy("order_id").agg(
        F.sort_array(F.collect_set("product_id")).alias("products")
    )
    later = lambda i: F.slice("products", i + 2, F.size("products"))
    pairs = F.transform("products", lambda a, i: F.transform(later(i), lambda b: F.struct(a.alias("a"), b.alias("b"))))
    together = (
        orders.select(F.explode(F.flatten(pairs)).alias("pair"))
        .groupBy(F.col("pair.a").alias("product_a"), F.col("pair.b").alias("product_b"))
        .agg(F.count("*").alias("orders_together"))
    )
    each = orders.select(F.explode("products").alias("product")).groupBy("product").agg(F.count("*").alias("n"))
    all_orders = orders.agg(F.count("*")).scalar()
    return (
        together.join(each.select(F.col("product").alias("product_a"), F.col("n").alias("orders_a")), "product_a")
        .join(each.select(F.col("product").alias("product_b"), F.col("n").alias("orders_b")), "product_b")
        .select("product_a", "product_b", "orders_together", "orders_a", "orders_b")
        .withColumn("lift", F.col("orders_together") * all_orders / (F.col("orders_a").cast("double") * F.col("orders_b")))
    )


def _rejections(rows: DataFrame, dataset: str, tests: dict[str, Column]) -> DataFrame:
    """One row per value of ``rows`` that its column's test rejects."""
    found = [
        F.when(test, F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")))
        for c, test in tests.items()
    ]
    each = rows.select("batch_id", F.explode(F.array_compact(F.array(*found))).alias("r"))
    return each.select(F.lit(dataset).alias("dataset"), "r.column_name", "r.value", "batch_id")


def rejected_values(orders: DataFrame, products: DataFrame, later_products: DataFrame, customers: DataFrame) -> DataFrame:
    """Values the sources sent that the layers drop, blank out or set aside, with the deliveries carrying them.

    Rejected are order times and signup dates that are no such time or date, prices of the later product
    layout that are no number, and missing product ids and names.  Each feed is scanned once.
    """
    unread = lambda c, value: F.col(c).isNotNull() & value.isNull()
    missing = {c: F.col(c).isNull() for c in ("product_id", "product_name")}
    date = conform_column(F.col("signup_date"), T.StringType(), T.DateType())
    parts = [
        _rejections(orders, "orders", {"order_date": unread("order_date", parse_order_time("order_date"))}),
        _rejections(products, "products", missing),
        _rejections(
            later_products, "products", {**missing, "price": unread("price", text_to_number(F.col("price"), T.DoubleType()))}
        ),
        _rejections(customers, "customers", {"signup_date": unread("signup_date", date)}),
    ]
    return reduce(DataFrame.unionByName, parts).groupBy("dataset", "column_name", "value").agg(
        F.count("*").alias("row_count"), F.min("batch_id").alias("first_batch_id"), F.max("batch_id").alias("last_batch_id")
    )


def fact_differences(silver_orders: DataFrame, fact_lines: DataFrame) -> DataFrame:
    """Why the fact's revenue differs from what the source delivered: one row per line that differs.

    ``missing`` lines lost their place in the fact to another line of the order, ``leftover`` ones have since
    changed customer or product, ``outdated`` ones are held in an older state.
    """
    key = ["order_id", "line_no", "customer_id", "product_id"]
    source = latest_per_key(silver_orders, key[:2], [F.col("updated_at").desc(), F.col("batch_id").desc()])
    side = lambda rows, name: rows.select(
        *[F.col(k).alias(f"{name}_{k}") for k in key], F.col("updated_at").alias(f"{name}_time"), F.col("total_amount").alias(f"{name}_amount")
    )
    same = reduce(and_, [F.col(f"source_{k}").eqNullSafe(F.col(f"fact_{k}")) for k in key])
    both = side(source, "source").join(side(fact_lines, "fact"), same, "full")
    cause = F.when(F.col("fact_order_id").isNull(), "missing").when(F.col("source_order_id").isNull(), "leftover")
    return (
        both.withColumn("cause", cause.when(F.col("source_time") != F.col("fact_time"), "outdated"))
        .where("cause IS NOT NULL")
        .select(*[F.coalesce(f"source_{k}", f"fact_{k}").alias(k) for k in key], "cause", "source_amount", "fact_amount")
    )


def revenue_restatements(silver_orders: DataFrame) -> DataFrame:
    """Each order quarter's revenue as reported after every delivery, with what new lines and corrections added.

    A line's state changes only with a delivery that carries it, so deliveries are compared by these changes
    alone; running sums over quarter and currency, a small table, give the reports.
    """
    cents = F.coalesce(F.round(F.col("total_amount") * 100).cast("long"), F.lit(0))
    quarter = F.date_trunc("quarter", "order_date").cast("date")
    state = F.struct("updated_at", "batch_id", quarter.alias("order_quarter"), F.upper(F.trim("currency")).alias("currency"), cents.alias("cents"))
    per_delivery = silver_orders.groupBy("order_id", "line_no", "batch_id").agg(F.max(state).alias("state"))
    so_far = Window.partitionBy("order_id", "line_no").orderBy("batch_id")
    lines = per_delivery.select("batch_id", F.max("state").over(so_far).alias("new"), F.max("state").over(so_far.rowsBetween(Window.unboundedPreceding, -1)).alias("old"))
    first = F.col("old").isNull()
    part = lambda row, sign: F.struct(
        row["order_quarter"].alias("order_quarter"), row["currency"].alias("currency"), F.lit(sign).alias("lines"),
        (sign * row["cents"]).alias("cents"), F.when(first, row["cents"]).otherwise(0).alias("fresh"),
    )
    sides = F.when(first, F.array(part(F.col("new"), 1))).otherwise(F.array(part(F.col("new"), 1), part(F.col("old"), -1)))
    sums = ["lines", "cents", "fresh"]
    group = ["order_quarter", "currency"]
    changes = lines.select("batch_id", F.inline(sides)).groupBy("batch_id", *group).agg(*[F.sum(c).alias(c) for c in sums])
    # One number per delivery reaches the driver: a group is reported from its first delivery on.
    deliveries = F.array(*[F.lit(r[0]) for r in silver_orders.select("batch_id").distinct().orderBy("batch_id").collect()])
    begun = changes.groupBy(*group).agg(F.min("batch_id").alias("begun"))
    reported = begun.select(F.explode(F.filter(deliveries, lambda b: b >= F.col("begun"))).alias("batch_id"), *group, *[F.lit(0).alias(c) for c in sums])
    each = changes.unionByName(reported).groupBy("batch_id", *group).agg(*[F.sum(c).alias(c) for c in sums])
    running = Window.partitionBy(*group).orderBy("batch_id")
    return each.select(
        "batch_id", *group, F.sum("lines").over(running).alias("order_lines"), (F.sum("cents").over(running) / 100).alias("revenue"),
        (F.col("fresh") / 100).alias("new_revenue"), ((F.col("cents") - F.col("fresh")) / 100).alias("corrected_revenue"),
    )
