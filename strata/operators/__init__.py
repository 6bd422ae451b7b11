"""Reusable table operators: each takes and returns DataFrames."""

from strata.operators.asof import as_of_lookup
from strata.operators.columns import (
    derive_columns,
    drop_columns,
    prefix_columns,
    rename_columns,
    select_alias,
    union_by_name,
)
from strata.operators.conform import conform
from strata.operators.dedup import dedup_order_lines, latest_per_key, latest_version_order
from strata.operators.keys import assign_dense_keys, max_key, max_key_value
from strata.operators.merge import DuplicateKeyError, check_unique_keys, merge_upsert
from strata.operators.quality import PRODUCT_RULES, expect_all_or_drop, rule_failure_counts
from strata.operators.ranking import dense_rank_by, group_ranks, rank_by, row_number_by
from strata.operators.scd import (
    attach_stored,
    current_versions,
    scd1_upsert,
    scd2_history,
    split_new_existing,
    stamp_audit_times,
)

__all__ = [
    "as_of_lookup",
    "derive_columns",
    "drop_columns",
    "prefix_columns",
    "rename_columns",
    "select_alias",
    "union_by_name",
    "conform",
    "dedup_order_lines",
    "latest_per_key",
    "latest_version_order",
    "assign_dense_keys",
    "max_key",
    "max_key_value",
    "DuplicateKeyError",
    "check_unique_keys",
    "merge_upsert",
    "PRODUCT_RULES",
    "expect_all_or_drop",
    "rule_failure_counts",
    "dense_rank_by",
    "group_ranks",
    "rank_by",
    "row_number_by",
    "attach_stored",
    "current_versions",
    "split_new_existing",
    "stamp_audit_times",
    "scd1_upsert",
    "scd2_history",
]
