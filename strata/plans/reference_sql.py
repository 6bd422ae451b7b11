"""Reference SQL (DuckDB dialect) stating what the retail jobs return.

Each constant is a query over the raw feeds, registered as views under their feed
names.  The tests run it beside the Spark job and compare the results.  The SQL is
written independently of the jobs: the gold tables in particular are stated in closed
form (a customer's key follows the order of first appearance, its attributes come from
the last load that carried it), not by replaying the loads.
"""

# Mail domain: the second '@'-separated piece, NULL without '@'.
_DOMAIN = "string_split(email, '@')[2]"

# Order-time text in one of the three accepted layouts, read as UTC; NULL otherwise.
_ORDER_TS = """CASE
  WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    THEN try_strptime(order_date, '%Y-%m-%d')
  WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
    THEN try_strptime(order_date, '%Y-%m-%d %H:%M:%S')
  WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
    THEN try_strptime(order_date, '%Y-%m-%dT%H:%M:%S')
END"""

_ORDER_COLUMNS = (
    "order_id, line_no, customer_id, product_id, order_date, quantity, unit_price, total_amount, "
    "currency, status, channel, gift_message, updated_at, batch_id"
)

_CUSTOMER_COLUMNS = (
    "customer_id, first_name, last_name, email, phone, segment, region_id, city, address, signup_date, updated_at, batch_id"
)

SILVER_ORDERS_CTE = f"""silver_orders AS (
  SELECT order_id, line_no, customer_id, product_id, CAST(ts AS TIMESTAMP) AS order_date, quantity, unit_price,
         total_amount, currency, status, channel, gift_message, updated_at, batch_id, CAST(year(ts) AS INTEGER) AS "Year"
  FROM (SELECT *, {_ORDER_TS} AS ts FROM order_feed)
)"""

PRODUCT_CHANGES_CTE = """product_changes AS (
  SELECT product_id, product_name, brand, category, price, description, CAST(NULL AS INTEGER) AS weight_grams,
         updated_at, batch_id, 1 AS feed_rank
  FROM product_feed
  UNION ALL
  SELECT product_id, product_name, brand, category,
         CASE WHEN regexp_full_match(trim(price), '[+-]?[0-9]+([.][0-9]+)?') THEN CAST(trim(price) AS DOUBLE) END,
         CAST(NULL AS VARCHAR), weight_grams, updated_at, batch_id, 0
  FROM product_feed_v2
)"""

# Product history: one change per (product, time), a version wherever the tracked values change.
PRODUCT_HISTORY_CTE = f"""{PRODUCT_CHANGES_CTE},
one_change AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id, updated_at
                                 ORDER BY batch_id DESC, feed_rank, product_name, brand, category, price,
                                          description, weight_grams) AS rn
    FROM product_changes WHERE product_id IS NOT NULL AND product_name IS NOT NULL)
  WHERE rn = 1
),
marked AS (
  SELECT *, lag(updated_at) OVER w AS prev_ts,
         (lag(product_name) OVER w IS NOT DISTINCT FROM product_name
          AND lag(brand) OVER w IS NOT DISTINCT FROM brand
          AND lag(category) OVER w IS NOT DISTINCT FROM category
          AND lag(price) OVER w IS NOT DISTINCT FROM price
          AND lag(description) OVER w IS NOT DISTINCT FROM description
          AND lag(weight_grams) OVER w IS NOT DISTINCT FROM weight_grams) AS same
  FROM one_change
  WINDOW w AS (PARTITION BY product_id ORDER BY updated_at)
),
history AS (
  SELECT product_id, product_name, brand, category, price, description, weight_grams,
         CAST(updated_at AS TIMESTAMP) AS valid_from,
         CAST(lead(updated_at) OVER (PARTITION BY product_id ORDER BY updated_at) AS TIMESTAMP) AS valid_to
  FROM marked WHERE prev_ts IS NULL OR NOT same
)"""

# Loads: deliveries up to 8 form the first load, each later delivery one load; a load
# runs at the start of the quarter after its delivery.
_LOAD = "greatest(batch_id, 8)"
_RUN_TS = "(TIMESTAMP '2021-01-01' + to_months(3 * {run}))"

CUSTOMER_DIM_CTE = f"""silver_customers AS (
  SELECT customer_id, email, phone, segment, region_id, city, address, signup_date, updated_at, batch_id,
         {_DOMAIN} AS domain, first_name || ' ' || last_name AS fullname, {_LOAD} AS load
  FROM shopper_feed
),
customer_loads AS (
  SELECT customer_id, min(load) AS first_load, max(load) AS last_load FROM silver_customers GROUP BY customer_id
),
customer_keys AS (
  SELECT customer_id, first_load, CAST(row_number() OVER (ORDER BY first_load, customer_id) AS BIGINT) AS sk
  FROM customer_loads
),
customer_dim AS (
  SELECT k.sk AS "DimCustomerKey", s.customer_id, s.email, s.phone, s.segment, s.region_id, s.city, s.address,
         s.signup_date, s.updated_at, s.batch_id, s.domain, s.fullname,
         {_RUN_TS.format(run="l.first_load")} AS create_date, {_RUN_TS.format(run="l.last_load")} AS update_date
  FROM (SELECT *, row_number() OVER (PARTITION BY customer_id, load ORDER BY updated_at DESC, batch_id DESC) AS rn
        FROM silver_customers) s
  JOIN customer_loads l ON s.customer_id = l.customer_id AND s.load = l.last_load
  JOIN customer_keys k ON s.customer_id = k.customer_id
  WHERE s.rn = 1
)"""

# The fact after every load: each key's row comes from the last load carrying it; keys
# are those known at that load.
FACT_CTE = f"""{SILVER_ORDERS_CTE},
{PRODUCT_CHANGES_CTE},
{CUSTOMER_DIM_CTE},
product_loads AS (
  SELECT product_id, min({_LOAD}) AS first_load FROM product_changes
  WHERE product_id IS NOT NULL AND product_name IS NOT NULL GROUP BY product_id
),
picked AS (
  SELECT * FROM (
    SELECT *, {_LOAD} AS load,
           row_number() OVER (PARTITION BY order_id, customer_id, product_id
                              ORDER BY {_LOAD} DESC, updated_at DESC, batch_id DESC, total_amount DESC NULLS LAST,
                                       quantity DESC NULLS LAST, line_no) AS rn
    FROM silver_orders WHERE batch_id <= {{last_load}})
  WHERE rn = 1
),
fact AS (
  SELECT p.order_id, p.line_no, p.customer_id, p.product_id, p.order_date, p.quantity, p.unit_price, p.total_amount,
         p.currency, p.status, p.channel, p.gift_message, p.updated_at, p.batch_id, p."Year",
         CASE WHEN k.first_load <= p.load THEN k.sk END AS "DimCustomerKey",
         CASE WHEN pl.first_load <= p.load THEN p.product_id END AS dim_product_id
  FROM picked p
  LEFT JOIN customer_keys k ON p.customer_id = k.customer_id
  LEFT JOIN product_loads pl ON p.product_id = pl.product_id
)"""

CUSTOMER_ROWS_PER_DOMAIN = f"""
SELECT {_DOMAIN} AS domain, count(customer_id) AS total_customers FROM shopper_feed GROUP BY 1
"""

DOMAINS_BY_CUSTOMER_ROWS = f"""
SELECT CAST(row_number() OVER (ORDER BY total_customers DESC, domain ASC NULLS LAST) AS INTEGER) AS position,
       domain, total_customers
FROM ({CUSTOMER_ROWS_PER_DOMAIN})
"""

LATEST_CUSTOMER_VERSION = f"""
SELECT {_CUSTOMER_COLUMNS} FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC, batch_id DESC) AS rn
  FROM shopper_feed)
WHERE rn = 1
"""

LATEST_ORDER_LINE_PER_KEY = f"""
SELECT {_ORDER_COLUMNS} FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id, customer_id, product_id
                               ORDER BY updated_at DESC, batch_id DESC, total_amount DESC NULLS LAST,
                                        quantity DESC NULLS LAST, line_no) AS rn
  FROM order_feed)
WHERE rn = 1
"""

EMPTY_CUSTOMER_DIMENSION = """
SELECT CAST(NULL AS BIGINT) AS "DimCustomerKey", CAST(NULL AS BIGINT) AS customer_id,
       CAST(NULL AS TIMESTAMP) AS create_date, CAST(NULL AS TIMESTAMP) AS update_date
FROM shopper_feed WHERE false
"""

PRODUCT_PRICE_DISCOUNT = "SELECT product_id, price, price * 0.90 AS discounted_price FROM product_feed"

PRODUCTS_WITH_DISCOUNT = "SELECT *, price * 0.90 AS discounted_price FROM product_feed"

PRODUCT_LOOKUP_COLUMNS = "SELECT product_id AS dim_product_id, product_name, price FROM product_feed"

CUSTOMERS_WITHOUT_NAMES = (
    "SELECT customer_id, email, phone, segment, region_id, city, address, signup_date, updated_at, batch_id FROM shopper_feed"
)

CUSTOMERS_WITH_OLD_NAMES = """
SELECT customer_id AS old_customer_id, first_name, last_name, email, phone, segment, region_id, city, address,
       signup_date, updated_at AS old_updated_at, batch_id AS old_batch_id
FROM shopper_feed
"""

ORDERS_WITH_PARSED_TIME = f"WITH {SILVER_ORDERS_CTE} SELECT * FROM silver_orders"

FREE_MAIL_CUSTOMERS = f"""
SELECT domain AS filter_domain, customer_id, email, domain, updated_at, batch_id
FROM (SELECT *, {_DOMAIN} AS domain FROM shopper_feed)
WHERE domain IN ('quickmail.example', 'postbox.example', 'webmail.example')
"""

PRODUCTS_PASSING_RULES = f"""
WITH {PRODUCT_CHANGES_CTE}
SELECT product_id, product_name, brand, updated_at, batch_id FROM product_changes
WHERE product_id IS NOT NULL AND product_name IS NOT NULL
"""

PRODUCT_RULE_FAILURES = f"""
WITH {PRODUCT_CHANGES_CTE}
SELECT 'rule1' AS rule, count(*) FILTER (WHERE product_id IS NULL) AS failed_rows FROM product_changes
UNION ALL SELECT 'rule2', count(*) FILTER (WHERE product_name IS NULL) FROM product_changes
UNION ALL SELECT 'passed', count(*) FILTER (WHERE product_id IS NOT NULL AND product_name IS NOT NULL) FROM product_changes
"""

CUSTOMER_EMAIL_DOMAINS = f"SELECT customer_id, updated_at, batch_id, email, {_DOMAIN} AS domain FROM shopper_feed"

CUSTOMER_FULL_NAMES = (
    "SELECT customer_id, updated_at, batch_id, first_name, last_name, first_name || ' ' || last_name AS fullname "
    "FROM shopper_feed"
)

ORDER_TIMES = f"""
SELECT order_id, line_no, updated_at, batch_id, order_date, CAST({_ORDER_TS} AS TIMESTAMP) AS order_ts FROM order_feed
"""

ORDER_YEARS = f"""
SELECT order_id, line_no, updated_at, batch_id, CAST(year({_ORDER_TS}) AS INTEGER) AS "Year" FROM order_feed
"""

SILVER_ORDER_COUNT = "SELECT count(*) AS row_count FROM order_feed"

_RANK_COLUMNS = 'order_id, line_no, updated_at, batch_id, "Year", total_amount'
_BY_AMOUNT = 'PARTITION BY "Year" ORDER BY total_amount DESC NULLS LAST'
_TIE_BREAK = "order_id, line_no, updated_at, batch_id"

ORDER_DENSE_RANKS = f"""
WITH {SILVER_ORDERS_CTE}
SELECT {_RANK_COLUMNS}, CAST(dense_rank() OVER ({_BY_AMOUNT}) AS INTEGER) AS flag FROM silver_orders
"""

ORDER_RANKS = f"""
WITH {SILVER_ORDERS_CTE}
SELECT {_RANK_COLUMNS}, CAST(rank() OVER ({_BY_AMOUNT}) AS INTEGER) AS rank_flag FROM silver_orders
"""

ORDER_ROW_NUMBERS = f"""
WITH {SILVER_ORDERS_CTE}
SELECT {_RANK_COLUMNS}, CAST(row_number() OVER ({_BY_AMOUNT}, {_TIE_BREAK}) AS INTEGER) AS row_flag FROM silver_orders
"""

ORDER_ALL_RANKS = f"""
WITH {SILVER_ORDERS_CTE}
SELECT {_RANK_COLUMNS},
       CAST(dense_rank() OVER ({_BY_AMOUNT}) AS INTEGER) AS flag,
       CAST(rank() OVER ({_BY_AMOUNT}) AS INTEGER) AS rank_flag,
       CAST(row_number() OVER ({_BY_AMOUNT}, {_TIE_BREAK}) AS INTEGER) AS row_number
FROM silver_orders
"""

TOP_ORDER_LINES_PER_YEAR = f"""
WITH {SILVER_ORDERS_CTE},
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id, line_no ORDER BY updated_at DESC, batch_id DESC) AS rn
    FROM silver_orders)
  WHERE rn = 1 AND "Year" IS NOT NULL AND total_amount IS NOT NULL
)
SELECT * FROM (
  SELECT "Year", CAST(rank() OVER (PARTITION BY "Year" ORDER BY total_amount DESC) AS INTEGER) AS rank,
         order_id, line_no, customer_id, total_amount
  FROM latest)
WHERE rank <= 10
"""

CONFORMED_CUSTOMERS = f"""
SELECT customer_id, first_name, last_name, email, phone, segment, coalesce(region_id, 0) AS region_id, city, address,
       CASE WHEN regexp_full_match(signup_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
            THEN CAST(try_strptime(signup_date, '%Y-%m-%d') AS DATE) END AS signup_date,
       updated_at, batch_id
FROM ({LATEST_CUSTOMER_VERSION})
WHERE customer_id IS NOT NULL
"""

PRODUCT_ROWS_VIEW = "SELECT product_id, brand, price FROM product_feed"

LATER_PRODUCT_LAYOUT = "SELECT * FROM product_feed_v2"

PRODUCT_HISTORY = f"""
WITH {PRODUCT_HISTORY_CTE}
SELECT *, valid_to IS NULL AS is_current FROM history
"""

CURRENT_PRODUCT_VERSIONS = f"""
WITH {PRODUCT_HISTORY_CTE}
SELECT product_id, product_name, brand, category, price, description, weight_grams, valid_from
FROM history WHERE valid_to IS NULL
"""

CUSTOMER_DIMENSION_FIRST_LOAD = f"""
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC, batch_id DESC) AS rn
    FROM shopper_feed WHERE batch_id <= 8)
  WHERE rn = 1
)
SELECT CAST(row_number() OVER (ORDER BY customer_id) AS BIGINT) AS "DimCustomerKey", customer_id, email, phone,
       segment, region_id, city, address, signup_date, updated_at, batch_id, {_DOMAIN} AS domain,
       first_name || ' ' || last_name AS fullname,
       TIMESTAMP '2023-01-01 00:00:00' AS create_date, TIMESTAMP '2023-01-01 00:00:00' AS update_date
FROM latest
"""

CUSTOMER_DIMENSION_AFTER_ALL_LOADS = f"WITH {CUSTOMER_DIM_CTE} SELECT * FROM customer_dim"

DIMENSION_CUSTOMERS_PER_DOMAIN = f"""
WITH {CUSTOMER_DIM_CTE},
counts AS (SELECT domain, count(*) AS customers FROM customer_dim GROUP BY domain)
SELECT CAST(row_number() OVER (ORDER BY customers DESC, domain ASC NULLS LAST) AS INTEGER) AS position, domain, customers
FROM counts
"""

FACT_AFTER_FIRST_LOAD = f"WITH {FACT_CTE.replace("{last_load}", "8")} SELECT * FROM fact"

FACT_AFTER_ALL_LOADS = f"WITH {FACT_CTE.replace("{last_load}", "16")} SELECT * FROM fact"

REVENUE_BY_YEAR_DOMAIN_BRAND = f"""
WITH {FACT_CTE.replace("{last_load}", "16")},
{PRODUCT_HISTORY_CTE.replace(PRODUCT_CHANGES_CTE + ",", "", 1)}
SELECT f."Year", c.domain, h.brand, count(*) AS order_lines,
       CAST(sum(CAST(f.total_amount AS DECIMAL(18, 2))) AS DOUBLE) AS revenue
FROM fact f
LEFT JOIN customer_dim c ON f."DimCustomerKey" = c."DimCustomerKey"
LEFT JOIN (SELECT * FROM history WHERE valid_to IS NULL) h ON f.dim_product_id = h.product_id
GROUP BY 1, 2, 3
"""

ORPHAN_FACT_ROWS = f"""
WITH {FACT_CTE.replace("{last_load}", "16")}
SELECT order_id, customer_id, product_id, "Year", "DimCustomerKey" IS NULL AS missing_customer,
       dim_product_id IS NULL AS missing_product
FROM fact WHERE "DimCustomerKey" IS NULL OR dim_product_id IS NULL
"""

PRICE_AT_ORDER_TIME = f"""
WITH {FACT_CTE.replace("{last_load}", "16")},
{PRODUCT_HISTORY_CTE.replace(PRODUCT_CHANGES_CTE + ",", "", 1)}
SELECT f.order_id, f.customer_id, f.product_id, f.order_date, h.valid_from AS version_valid_from,
       h.price AS price_at_order
FROM (SELECT * FROM fact WHERE product_id IS NOT NULL AND order_date IS NOT NULL) f
LEFT JOIN history h ON f.product_id = h.product_id AND h.valid_from <= f.order_date
                   AND (h.valid_to IS NULL OR f.order_date < h.valid_to)
"""

REVENUE_BY_YEAR_REGION = f"""
WITH {FACT_CTE.replace("{last_load}", "16")}
SELECT f."Year", c.region_id, r.region_name, count(*) AS order_lines,
       CAST(sum(CAST(f.total_amount AS DECIMAL(18, 2))) AS DOUBLE) AS revenue
FROM fact f
LEFT JOIN customer_dim c ON f."DimCustomerKey" = c."DimCustomerKey"
LEFT JOIN regions r ON c.region_id = r.region_id
GROUP BY 1, 2, 3
"""

_CUSTOMER_TRACKED = "email, phone, segment, region_id, city, address, signup_date, domain, fullname"

CUSTOMER_HISTORY = f"""
WITH silver AS (
  SELECT customer_id, email, phone, segment, region_id, city, address, signup_date, updated_at, batch_id,
         {_DOMAIN} AS domain, first_name || ' ' || last_name AS fullname
  FROM shopper_feed
),
one_change AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id, updated_at ORDER BY batch_id DESC, {_CUSTOMER_TRACKED}) AS rn
    FROM silver)
  WHERE rn = 1
),
marked AS (
  SELECT *, lag(updated_at) OVER w AS prev_ts,
         (lag(email) OVER w IS NOT DISTINCT FROM email AND lag(phone) OVER w IS NOT DISTINCT FROM phone
          AND lag(segment) OVER w IS NOT DISTINCT FROM segment AND lag(region_id) OVER w IS NOT DISTINCT FROM region_id
          AND lag(city) OVER w IS NOT DISTINCT FROM city AND lag(address) OVER w IS NOT DISTINCT FROM address
          AND lag(signup_date) OVER w IS NOT DISTINCT FROM signup_date AND lag(domain) OVER w IS NOT DISTINCT FROM domain
          AND lag(fullname) OVER w IS NOT DISTINCT FROM fullname) AS same
  FROM one_change
  WINDOW w AS (PARTITION BY customer_id ORDER BY updated_at)
),
versions AS (SELECT * FROM marked WHERE prev_ts IS NULL OR NOT same)
SELECT customer_id, {_CUSTOMER_TRACKED}, CAST(updated_at AS TIMESTAMP) AS valid_from,
       CAST(lead(updated_at) OVER (PARTITION BY customer_id ORDER BY updated_at) AS TIMESTAMP) AS valid_to,
       lead(updated_at) OVER (PARTITION BY customer_id ORDER BY updated_at) IS NULL AS is_current
FROM versions
"""

ORDER_DELIVERY_QUALITY = f"""
WITH copies AS (
  SELECT {_ORDER_COLUMNS.replace(", batch_id", "")}, batch_id, count(*) AS n
  FROM order_feed GROUP BY ALL
),
firsts AS (
  SELECT *, min(batch_id) OVER (PARTITION BY {_ORDER_COLUMNS.replace(", batch_id", "")}) AS first_batch,
         CAST({_ORDER_TS} AS TIMESTAMP) AS ts
  FROM copies
)
SELECT batch_id, CAST(sum(n) AS BIGINT) AS lines, CAST(sum(n - 1) AS BIGINT) AS repeated_in_delivery,
       CAST(sum(CASE WHEN first_batch < batch_id THEN n ELSE 0 END) AS BIGINT) AS resent_unchanged,
       CAST(sum(CASE WHEN ts < TIMESTAMP '2021-01-01' + to_months(3 * (batch_id - 1)) THEN n ELSE 0 END) AS BIGINT)
         AS late_lines,
       CAST(sum(CASE WHEN ts IS NULL THEN n ELSE 0 END) AS BIGINT) AS unreadable_order_time
FROM firsts GROUP BY batch_id
"""

ORDER_LINES_WITH_KEYS = f"""
WITH {PRODUCT_CHANGES_CTE},
customer_keys AS (
  SELECT customer_id, CAST(row_number() OVER (ORDER BY customer_id) AS BIGINT) AS sk
  FROM (SELECT DISTINCT customer_id FROM shopper_feed)
),
product_keys AS (
  SELECT DISTINCT product_id FROM product_changes WHERE product_id IS NOT NULL AND product_name IS NOT NULL
)
SELECT o.order_id, o.line_no, o.updated_at, o.batch_id, o.customer_id, o.product_id,
       c.sk AS "DimCustomerKey", p.product_id AS dim_product_id
FROM order_feed o
LEFT JOIN customer_keys c ON o.customer_id = c.customer_id
LEFT JOIN product_keys p ON o.product_id = p.product_id
"""

_FINISHED_FACT = FACT_CTE.replace("{last_load}", "16")

REPAIRED_FACT_KEYS = f"""
WITH {_FINISHED_FACT}
SELECT f.order_id, f.customer_id, f.product_id, k.sk AS "DimCustomerKey", p.product_id AS dim_product_id,
       f."DimCustomerKey" IS NULL AND k.sk IS NOT NULL AS customer_repaired,
       f.dim_product_id IS NULL AND p.product_id IS NOT NULL AS product_repaired
FROM fact f
LEFT JOIN customer_keys k ON f.customer_id = k.customer_id
LEFT JOIN product_loads p ON f.product_id = p.product_id
WHERE (f."DimCustomerKey" IS NULL AND k.sk IS NOT NULL) OR (f.dim_product_id IS NULL AND p.product_id IS NOT NULL)
"""

# A key's row of one load is in the fact until the next load that carries the key.
FACT_YEARS_PER_MERGE = f"""
WITH {SILVER_ORDERS_CTE},
loaded AS (
  SELECT *, lead(load) OVER (PARTITION BY order_id, customer_id, product_id ORDER BY load) AS replaced FROM (
    SELECT *, {_LOAD} AS load,
           row_number() OVER (PARTITION BY order_id, customer_id, product_id, {_LOAD}
                              ORDER BY updated_at DESC, batch_id DESC, total_amount DESC NULLS LAST,
                                       quantity DESC NULLS LAST, line_no) AS rn
    FROM silver_orders)
  WHERE rn = 1
)
SELECT CAST(b AS INTEGER) AS batch_id, "Year",
       count(*) FILTER (load < b AND (replaced IS NULL OR replaced >= b)) AS rows_before,
       count(*) FILTER (load <= b AND (replaced IS NULL OR replaced > b)) AS rows_after,
       count(*) FILTER (load = b) AS rows_merged
FROM loaded, range(9, 17) r(b)
GROUP BY ALL
HAVING count(*) FILTER (load = b OR replaced = b) > 0
"""

RETENTION_PER_COHORT = f"""
WITH {_FINISHED_FACT},
active AS (
  SELECT DISTINCT customer_id, CAST(date_trunc('quarter', order_date) AS DATE) AS quarter
  FROM fact WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
),
cohorts AS (SELECT customer_id, min(quarter) AS cohort_quarter FROM active GROUP BY customer_id),
sizes AS (SELECT cohort_quarter, count(*) AS cohort_size FROM cohorts GROUP BY cohort_quarter)
SELECT cohort_quarter, CAST(date_diff('quarter', cohort_quarter, quarter) AS INTEGER) AS quarters_since,
       count(*) AS customers, cohort_size, count(*) / cohort_size AS retention
FROM active JOIN cohorts USING (customer_id) JOIN sizes USING (cohort_quarter)
GROUP BY cohort_quarter, quarter, cohort_size
"""

PRODUCT_PAIRS = f"""
WITH {_FINISHED_FACT},
items AS (SELECT DISTINCT order_id, product_id FROM fact WHERE product_id IS NOT NULL),
each AS (SELECT product_id, count(*) AS n FROM items GROUP BY product_id),
pairs AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together
  FROM items a JOIN items b ON a.order_id = b.order_id AND a.product_id < b.product_id
  GROUP BY ALL
)
SELECT product_a, product_b, orders_together, a.n AS orders_a, b.n AS orders_b,
       orders_together * (SELECT count(DISTINCT order_id) FROM items) / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM pairs JOIN each a ON product_a = a.product_id JOIN each b ON product_b = b.product_id
"""

REJECTED_SOURCE_VALUES = f"""
WITH rejected AS (
  SELECT 'orders' AS dataset, 'order_date' AS column_name, order_date AS value, batch_id
  FROM order_feed WHERE order_date IS NOT NULL AND {_ORDER_TS} IS NULL
  UNION ALL
  SELECT 'products', 'price', price, batch_id FROM product_feed_v2
  WHERE price IS NOT NULL AND NOT regexp_full_match(trim(price), '[+-]?[0-9]+([.][0-9]+)?')
  UNION ALL
  SELECT 'products', 'product_id', NULL, batch_id
  FROM (SELECT product_id, batch_id FROM product_feed UNION ALL SELECT product_id, batch_id FROM product_feed_v2)
  WHERE product_id IS NULL
  UNION ALL
  SELECT 'products', 'product_name', NULL, batch_id
  FROM (SELECT product_name, batch_id FROM product_feed UNION ALL SELECT product_name, batch_id FROM product_feed_v2)
  WHERE product_name IS NULL
  UNION ALL
  SELECT 'customers', 'signup_date', signup_date, batch_id FROM shopper_feed
  WHERE signup_date IS NOT NULL AND (NOT regexp_full_match(signup_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                                     OR try_strptime(signup_date, '%Y-%m-%d') IS NULL)
)
SELECT dataset, column_name, value, count(*) AS row_count, min(batch_id) AS first_batch_id, max(batch_id) AS last_batch_id
FROM rejected GROUP BY ALL
"""

FACT_DIFFERENCES = f"""
WITH source AS (
  SELECT * FROM order_feed
  QUALIFY row_number() OVER (PARTITION BY order_id, line_no ORDER BY updated_at DESC, batch_id DESC) = 1),
fact AS (SELECT * FROM ({FACT_AFTER_ALL_LOADS}))
SELECT coalesce(s.order_id, f.order_id) AS order_id, coalesce(s.line_no, f.line_no) AS line_no,
       coalesce(s.customer_id, f.customer_id) AS customer_id, coalesce(s.product_id, f.product_id) AS product_id,
       CASE WHEN f.order_id IS NULL THEN 'missing' WHEN s.order_id IS NULL THEN 'leftover' ELSE 'outdated' END AS cause,
       s.total_amount AS source_amount, f.total_amount AS fact_amount
FROM source s FULL JOIN fact f
  ON s.order_id = f.order_id AND s.line_no = f.line_no
 AND s.customer_id IS NOT DISTINCT FROM f.customer_id AND s.product_id IS NOT DISTINCT FROM f.product_id
WHERE f.order_id IS NULL OR s.order_id IS NULL OR s.updated_at <> f.updated_at"""

REVENUE_PER_DELIVERY = f"""
WITH lines AS (
  SELECT order_id, line_no, batch_id, updated_at, CAST(date_trunc('quarter', order_date) AS DATE) AS q,
         upper(trim(currency)) AS c, coalesce(CAST(round(total_amount * 100) AS BIGINT), 0) AS cents,
         min(batch_id) OVER (PARTITION BY order_id, line_no) AS first_b
  FROM ({ORDERS_WITH_PARSED_TIME})),
deliveries AS (SELECT DISTINCT batch_id AS b FROM order_feed),
states AS (
  SELECT b, lines.* FROM deliveries JOIN lines ON batch_id <= b
  QUALIFY row_number() OVER (PARTITION BY b, order_id, line_no ORDER BY updated_at DESC, batch_id DESC) = 1),
held AS (SELECT q, c, min(b) AS first_held FROM states GROUP BY q, c),
sums AS (
  SELECT d.b, h.q, h.c, count(s.order_id) AS n, CAST(coalesce(sum(s.cents), 0) AS BIGINT) AS cents,
         CAST(coalesce(sum(s.cents) FILTER (WHERE s.first_b = d.b), 0) AS BIGINT) AS fresh
  FROM deliveries d JOIN held h ON h.first_held <= d.b
  LEFT JOIN states s ON s.b = d.b AND s.q IS NOT DISTINCT FROM h.q AND s.c IS NOT DISTINCT FROM h.c
  GROUP BY d.b, h.q, h.c)
SELECT b AS batch_id, q AS order_quarter, c AS currency, n AS order_lines, cents / 100 AS revenue, fresh / 100 AS new_revenue,
       (cents - fresh - coalesce(lag(cents) OVER (PARTITION BY q, c ORDER BY b), 0)) / 100 AS corrected_revenue
FROM sums"""
