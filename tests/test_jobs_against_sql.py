"""Every job with a SQL statement of its result matches that SQL on the sf0.01 feeds."""

import pytest

from strata.plans import jobs
from strata.plans import reference_sql as ref
from tests.compare import assert_same_rows, duck
from tests.conftest import data_dir

CASES = [
    (jobs.customers_per_domain, ref.CUSTOMER_ROWS_PER_DOMAIN),
    (jobs.sort_domains_desc, ref.DOMAINS_BY_CUSTOMER_ROWS),
    (jobs.dedup_by_key, ref.LATEST_CUSTOMER_VERSION),
    (jobs.dedup_composite_key, ref.LATEST_ORDER_LINE_PER_KEY),
    (jobs.empty_customer_dimension, ref.EMPTY_CUSTOMER_DIMENSION),
    (jobs.sql_udf_discount, ref.PRODUCT_PRICE_DISCOUNT),
    (jobs.sql_udf_in_dataframe, ref.PRODUCTS_WITH_DISCOUNT),
    (jobs.select_alias_lookup, ref.PRODUCT_LOOKUP_COLUMNS),
    (jobs.drop_name_columns, ref.CUSTOMERS_WITHOUT_NAMES),
    (jobs.rename_for_join, ref.CUSTOMERS_WITH_OLD_NAMES),
    (jobs.derive_order_columns, ref.ORDERS_WITH_PARSED_TIME),
    (jobs.filter_by_domain, ref.FREE_MAIL_CUSTOMERS),
    (jobs.expect_all_or_drop_products, ref.PRODUCTS_PASSING_RULES),
    (jobs.quality_rule_counts, ref.PRODUCT_RULE_FAILURES),
    (jobs.email_domain_column, ref.CUSTOMER_EMAIL_DOMAINS),
    (jobs.full_name_column, ref.CUSTOMER_FULL_NAMES),
    (jobs.parse_timestamp, ref.ORDER_TIMES),
    (jobs.order_year_column, ref.ORDER_YEARS),
    (jobs.count_rows, ref.SILVER_ORDER_COUNT),
    (jobs.window_dense_rank, ref.ORDER_DENSE_RANKS),
    (jobs.window_rank, ref.ORDER_RANKS),
    (jobs.window_row_number, ref.ORDER_ROW_NUMBERS),
    (jobs.window_rankings, ref.ORDER_ALL_RANKS),
    (jobs.top_orders_per_year, ref.TOP_ORDER_LINES_PER_YEAR),
    (jobs.conform_customers, ref.CONFORMED_CUSTOMERS),
    (jobs.temp_view_sql, ref.PRODUCT_ROWS_VIEW),
    (jobs.save_as_table_products, ref.LATER_PRODUCT_LAYOUT),
    (jobs.scd2_apply_changes, ref.PRODUCT_HISTORY),
    (jobs.current_product_versions, ref.CURRENT_PRODUCT_VERSIONS),
    (jobs.dim_customers_initial, ref.CUSTOMER_DIMENSION_FIRST_LOAD),
    (jobs.dim_customers_scd1, ref.CUSTOMER_DIMENSION_AFTER_ALL_LOADS),
    (jobs.dim_customers_per_domain, ref.DIMENSION_CUSTOMERS_PER_DOMAIN),
    (jobs.fact_orders_initial, ref.FACT_AFTER_FIRST_LOAD),
    (jobs.fact_orders_upsert, ref.FACT_AFTER_ALL_LOADS),
    (jobs.star_revenue, ref.REVENUE_BY_YEAR_DOMAIN_BRAND),
    (jobs.fact_orphan_orders, ref.ORPHAN_FACT_ROWS),
    (jobs.product_price_as_of, ref.PRICE_AT_ORDER_TIME),
    (jobs.region_revenue, ref.REVENUE_BY_YEAR_REGION),
    (jobs.customer_history, ref.CUSTOMER_HISTORY),
    (jobs.delivery_quality, ref.ORDER_DELIVERY_QUALITY),
    (jobs.star_key_lookup, ref.ORDER_LINES_WITH_KEYS),
    (jobs.fact_key_repair, ref.REPAIRED_FACT_KEYS),
    (jobs.fact_partitions_touched, ref.FACT_YEARS_PER_MERGE),
    (jobs.customer_retention, ref.RETENTION_PER_COHORT),
    (jobs.products_bought_together, ref.PRODUCT_PAIRS),
    (jobs.rejected_values, ref.REJECTED_SOURCE_VALUES),
    (jobs.fact_reconciliation, ref.FACT_DIFFERENCES),
    (jobs.revenue_restatements, ref.REVENUE_PER_DELIVERY),
]


@pytest.fixture(scope="module")
def con():
    return duck(data_dir("sf0.01"))


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, con, job, sql):
    assert_same_rows(job(spark, data_dir("sf0.01")), con, sql)
