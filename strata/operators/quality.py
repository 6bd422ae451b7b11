"""Row-level quality rules: named SQL predicates that a row must pass.

A rule passes only when its predicate is true; false and NULL both fail, so a rule
over a missing value rejects the row instead of letting it through unchecked.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

# The product rules of the history load: a product row needs an id and a name.
PRODUCT_RULES = {
    "rule1": "product_id IS NOT NULL",
    "rule2": "product_name IS NOT NULL",
}


def rule_passes(predicate: str) -> Column:
    """True when the predicate is true; false when it is false or NULL."""
    return F.coalesce(F.expr(predicate), F.lit(False))


def all_rules_pass(rules: Mapping[str, str]) -> Column:
    cond = F.lit(True)
    for predicate in rules.values():
        cond = cond & rule_passes(predicate)
    return cond


def failure_metrics(rules: Mapping[str, str]) -> list[Column]:
    """One aggregate per rule counting the rows it rejects."""
    return [F.count_if(~rule_passes(p)).alias(name) for name, p in rules.items()]


def expect_all_or_drop(
    df: DataFrame, rules: Mapping[str, str], observation: Observation | None = None
) -> DataFrame:
    """Keep the rows that pass every rule and drop the rest.

    When an ``Observation`` is given, the number of rows each rule rejected is recorded
    on it while the rows stream past (``observation.get`` after an action): no second
    pass over the data.  For a streaming DataFrame pass a name instead of an
    ``Observation`` via :func:`observe_failures`.
    """
    if observation is not None:
        df = df.observe(observation, *failure_metrics(rules))
    return df.where(all_rules_pass(rules))


def observe_failures(df: DataFrame, rules: Mapping[str, str], name: str) -> DataFrame:
    """Attach per-rule failure counts under a metric name (streaming progress reports them)."""
    return df.observe(name, *failure_metrics(rules))


def rule_failure_counts(df: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """A report of rejected rows per rule, plus a ``passed`` row.

    One scan, one partial-then-final aggregation.  A row failing several rules counts
    once for each; ``passed`` counts rows passing all rules, so it plus the rows
    failing any rule equals the input count.
    """
    counts = df.agg(*failure_metrics(rules), F.count_if(all_rules_pass(rules)).alias("passed"))
    names = [*rules.keys(), "passed"]
    stack = ", ".join(f"'{n}', `{n}`" for n in names)
    return counts.selectExpr(f"stack({len(names)}, {stack}) AS (rule, failed_rows)")


def column_fill(table: DataFrame) -> DataFrame:
    """Per column with a value: its name, its non-NULL values and the table's rows, from one aggregate."""
    counts = table.agg(F.count("*").alias("__rows"), *[F.count(F.col(f"`{c}`")).alias(c) for c in table.columns])
    columns = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").alias("filled")) for c in table.columns])
    return counts.select(F.inline(columns), F.col("__rows").alias("row_count")).where("filled > 0")


def row_kinds(table: DataFrame) -> DataFrame:
    """One row: ``row_count``, and ``distinct_rows`` that differ in some column, NULLs being equal.

    Made for tables whose rows nearly all differ: grouping them per task first would hold them all in memory, so
    they are sorted once instead.
    """
    nth = F.row_number().over(Window.partitionBy(*table.columns).orderBy(table.columns[0]))
    return table.select(nth.alias("nth")).agg(F.count("*").alias("row_count"), F.count_if(F.col("nth") == 1).alias("distinct_rows"))
