"""Reference SQL (DuckDB dialect) stating what the jobs in ``orderlens.plans.jobs`` return.

Each constant is a complete query over the raw tables registered as views under their own
names (customer_records, order_records, products, api_records). Tests run them in DuckDB and
compare with the Spark jobs. They restate the semantics independently of the Spark code, in
plain SQL, so a reader can check one against the other.
"""

from orderlens.functions.text import MISSING_TOKENS

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)
_WS = (
    r"[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)


def _tok(c):
    return f"CASE WHEN {c} IN ({_TOKENS}) THEN NULL ELSE {c} END"


def _strip(c):
    return f"regexp_replace({c}, '^{_WS}+|{_WS}+$', '', 'g')"


def _day(c, pattern, fmt):
    return f"CASE WHEN regexp_full_match({c}, '{pattern}') THEN CAST(try_strptime({c}, '{fmt}') AS DATE) END"


def _iso_day(c):
    return _day(c, "[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}", "%Y-%m-%d")


def _order_day(c):
    return (
        f"COALESCE({_iso_day(c)}, {_day(c, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}', '%d/%m/%Y')}, "
        f"{_day(c, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}', '%m-%d-%Y')})"
    )


def _strict_number(c):
    t = _strip(c)
    v = (f"CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
         f"THEN TRY_CAST({t} AS DOUBLE) END")
    return f"CASE WHEN isinf({v}) OR isnan({v}) THEN NULL ELSE {v} END"


def _loose_number(c):
    k = f"regexp_replace({c}, '[^0-9.\\-]', '', 'g')"
    return (f"COALESCE(CASE WHEN regexp_full_match({k}, '-?([0-9]+\\.?[0-9]*|\\.[0-9]+)') "
            f"THEN TRY_CAST({k} AS DOUBLE) END, 0.0) + 0.0")


def _status(c):
    low = f"lower({_tok(c)})"
    return (f"CASE {low} WHEN 'done' THEN 'completed' WHEN 'complete' THEN 'completed' "
            f"WHEN 'canceled' THEN 'cancelled' WHEN 'refund' THEN 'refunded' ELSE {low} END")


def _money(c):
    return f"CAST(COALESCE(SUM(CAST({c} AS DECIMAL(38,10))), 0) AS DOUBLE)"


CUSTOMERS_NORMALIZED_CTE = f"""
customers_normalized AS (
  SELECT customer_id,
         {_strip(_tok('name'))} AS name,
         lower({_tok('email')}) AS email,
         COALESCE(NULLIF({_strip(_tok('region'))}, ''), 'Unknown') AS region,
         {_iso_day(_tok('signup_date'))} AS signup_date,
         {_tok('source')} AS source,
         loaded_at,
         COALESCE(contains(lower({_tok('email')}), '@') AND contains(lower({_tok('email')}), '.'), false)
           AS is_valid_email
  FROM customer_records
)"""

CUSTOMERS_CLEAN_CTE = CUSTOMERS_NORMALIZED_CTE + """,
customers_clean AS (
  SELECT customer_id, name, email, region, signup_date, source, loaded_at, is_valid_email
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY customer_id
      ORDER BY signup_date DESC NULLS LAST, name ASC NULLS LAST, email ASC NULLS LAST,
               region ASC NULLS LAST, source ASC NULLS LAST, loaded_at ASC NULLS LAST) AS rn
    FROM customers_normalized)
  WHERE rn = 1
)"""

ORDERS_PARSED_CTE = f"""
orders_parsed AS (
  SELECT order_id, customer_id,
         {_tok('product')} AS product,
         {_strict_number(_tok('amount'))} AS amount,
         {_order_day(_tok('order_date'))} AS order_date,
         {_status('status')} AS status,
         ingested_at,
         {_tok('source_file')} AS source_file,
         {_tok('amount')} AS amount_text
  FROM order_records
  WHERE order_id IS NOT NULL OR customer_id IS NOT NULL
)"""

ORDERS_CLEAN_CTE = ORDERS_PARSED_CTE + """,
product_medians AS (
  SELECT product, median(amount) AS median_amount, count(amount) AS amount_count,
         count(*) - count(amount) AS missing_count
  FROM orders_parsed WHERE product IS NOT NULL GROUP BY product
),
orders_clean AS (
  SELECT o.order_id, o.customer_id, o.product, COALESCE(o.amount, m.median_amount) AS amount,
         o.order_date, o.status, o.ingested_at, o.source_file,
         strftime(o.order_date, '%Y-%m') AS order_year_month
  FROM orders_parsed o LEFT JOIN product_medians m ON o.product = m.product
)"""

ENRICHED_CTE = "WITH " + CUSTOMERS_CLEAN_CTE + "," + ORDERS_CLEAN_CTE + """,
orders_with_customers AS (
  SELECT o.*, c.name, c.email, c.region, c.signup_date, c.source, c.loaded_at, c.is_valid_email
  FROM orders_clean o LEFT JOIN customers_clean c ON o.customer_id IS NOT DISTINCT FROM c.customer_id
),
enriched AS (
  SELECT w.*, p.product_id, p.product_name, p.category, p.unit_price
  FROM orders_with_customers w LEFT JOIN products p ON w.product IS NOT DISTINCT FROM p.product_name
),
completed AS (SELECT * FROM enriched WHERE status = 'completed'),
latest AS (SELECT max(order_date) AS latest_date FROM completed),
active AS (
  SELECT DISTINCT customer_id FROM completed, latest
  WHERE customer_id IS NOT NULL AND order_date >= latest_date - INTERVAL 90 DAY
)
"""

CLEAN_CUSTOMERS_SQL = "WITH " + CUSTOMERS_CLEAN_CTE + " SELECT * FROM customers_clean"
CLEAN_ORDERS_SQL = "WITH " + ORDERS_CLEAN_CTE + " SELECT * FROM orders_clean"
PRODUCT_MEDIAN_AMOUNTS_SQL = ("WITH " + ORDERS_CLEAN_CTE +
                              " SELECT product, median_amount, amount_count, missing_count FROM product_medians")

NORMALIZE_CUSTOMER_TEXT_SQL = ("WITH " + CUSTOMERS_NORMALIZED_CTE +
                               " SELECT customer_id, loaded_at, name, email, region, is_valid_email"
                               " FROM customers_normalized")

PARSE_SIGNUP_DATES_SQL = f"""
SELECT customer_id, loaded_at, signup_date AS signup_text, {_iso_day('signup_date')} AS signup_day
FROM customer_records"""

PARSE_ORDER_DATES_SQL = f"""
SELECT order_id, ingested_at, order_date AS order_date_text, {_order_day('order_date')} AS order_day,
       strftime({_order_day('order_date')}, '%Y-%m') AS order_year_month
FROM order_records"""

PARSE_AMOUNTS_SQL = f"""
SELECT order_id, ingested_at, amount AS amount_text, {_strict_number('amount')} AS amount_value
FROM order_records"""

NORMALIZE_STATUSES_SQL = f"""
SELECT status AS status_text, {_status('status')} AS status, CAST(count(*) AS BIGINT) AS row_count
FROM order_records GROUP BY status"""

LATEST_CUSTOMER_VERSIONS_SQL = f"""
SELECT customer_id, name, email, region, signup_date, source, loaded_at FROM (
  SELECT *, row_number() OVER (
    PARTITION BY customer_id
    ORDER BY {_iso_day('signup_date')} DESC NULLS LAST, name ASC NULLS LAST, email ASC NULLS LAST,
             region ASC NULLS LAST, signup_date ASC NULLS LAST, source ASC NULLS LAST,
             loaded_at ASC NULLS LAST) AS rn
  FROM customer_records)
WHERE rn = 1"""

DROP_KEYLESS_ORDERS_SQL = """
SELECT * FROM order_records WHERE order_id IS NOT NULL OR customer_id IS NOT NULL"""

UNPARSED_SIGNUP_DATES_SQL = f"""
SELECT CAST(count_if({_iso_day('signup_date')} IS NULL) AS BIGINT) AS unparsed,
       CAST(count(*) AS BIGINT) AS total_rows
FROM customer_records"""

ORDERS_WITH_CUSTOMERS_SQL = ENRICHED_CTE + " SELECT * FROM orders_with_customers"
ORDERS_WITH_PRODUCTS_SQL = ENRICHED_CTE + """
SELECT o.*, p.product_id, p.product_name, p.category, p.unit_price
FROM orders_clean o LEFT JOIN products p ON o.product IS NOT DISTINCT FROM p.product_name"""
ENRICH_ORDERS_SQL = ENRICHED_CTE + " SELECT * FROM enriched"
COMPLETED_ORDERS_SQL = ENRICHED_CTE + " SELECT * FROM completed"
LATEST_ORDER_DATE_SQL = ENRICHED_CTE + " SELECT latest_date FROM latest"
RECENT_COMPLETED_ORDERS_SQL = ENRICHED_CTE + """
SELECT completed.* FROM completed, latest WHERE order_date >= latest_date - INTERVAL 90 DAY"""
ACTIVE_CUSTOMERS_SQL = ENRICHED_CTE + " SELECT customer_id FROM active"
CHURN_FLAGS_SQL = ENRICHED_CTE + """
SELECT c.customer_id, a.customer_id IS NULL AS churned
FROM customers_clean c LEFT JOIN active a ON c.customer_id = a.customer_id
WHERE c.customer_id IS NOT NULL"""

UNMATCHED_ORDERS_SQL = ENRICHED_CTE + """
SELECT order_id, customer_id, product, status, no_customer, no_product FROM (
  SELECT w.*, w.name IS NULL AS no_customer,
         NOT EXISTS (SELECT 1 FROM products p WHERE p.product_name IS NOT DISTINCT FROM w.product) AS no_product
  FROM orders_with_customers w)
WHERE no_customer OR no_product"""

MONTHLY_REVENUE_SQL = ENRICHED_CTE + f"""
SELECT order_year_month, {_money('amount')} AS total_revenue
FROM completed WHERE order_year_month IS NOT NULL GROUP BY order_year_month ORDER BY order_year_month"""

CUSTOMER_SPEND_SQL = ENRICHED_CTE + f"""
SELECT customer_id, name, region, {_money('amount')} AS total_spend
FROM completed GROUP BY customer_id, name, region"""

TOP_CUSTOMERS_SQL = ENRICHED_CTE + f""",
spend AS (
  SELECT customer_id, name, region, {_money('amount')} AS total_spend
  FROM completed WHERE customer_id IS NOT NULL GROUP BY customer_id, name, region
),
top AS (SELECT * FROM spend ORDER BY total_spend DESC, customer_id ASC LIMIT 10)
SELECT t.customer_id, t.name, t.region, t.total_spend, a.customer_id IS NULL AS churned
FROM top t LEFT JOIN active a ON t.customer_id = a.customer_id
ORDER BY t.total_spend DESC, t.customer_id ASC"""

CATEGORY_PERFORMANCE_SQL = ENRICHED_CTE + f"""
SELECT category, {_money('amount')} AS total_revenue, avg(amount) AS avg_order_value,
       CAST(count(order_id) AS BIGINT) AS number_of_orders
FROM completed GROUP BY category ORDER BY total_revenue DESC, category ASC NULLS LAST"""

PRODUCT_REVENUE_SQL = "WITH " + ORDERS_CLEAN_CTE + f""",
flagged AS (
  SELECT o.order_id, o.product, o.status, COALESCE(o.amount, m.median_amount) AS amount,
         o.amount IS NULL AND m.median_amount IS NOT NULL AS amount_imputed
  FROM orders_parsed o LEFT JOIN product_medians m ON o.product = m.product
),
lines AS (
  SELECT f.*, p.category
  FROM flagged f LEFT JOIN products p ON f.product IS NOT DISTINCT FROM p.product_name
  WHERE f.status = 'completed'
)
SELECT product, category, {_money('amount')} AS total_revenue,
       CAST(count(order_id) AS BIGINT) AS number_of_orders, CAST(count(*) AS BIGINT) AS line_count,
       CAST(count_if(amount_imputed) AS BIGINT) AS imputed_lines,
       count_if(amount_imputed) / count(*) AS imputed_share
FROM lines GROUP BY product, category
ORDER BY total_revenue DESC, product ASC NULLS LAST, category ASC NULLS LAST"""

CUSTOMERS_PER_REGION_SQL = "WITH " + CUSTOMERS_CLEAN_CTE + """
SELECT region, CAST(count(DISTINCT customer_id) AS BIGINT) AS num_customers
FROM customers_clean GROUP BY region"""

REGION_TOTALS_SQL = ENRICHED_CTE + f"""
SELECT region, CAST(count(order_id) AS BIGINT) AS num_orders, {_money('amount')} AS total_revenue
FROM completed GROUP BY region"""

_REGIONAL_CTE = ENRICHED_CTE + f""",
per_region AS (
  SELECT region, CAST(count(DISTINCT customer_id) AS BIGINT) AS num_customers
  FROM customers_clean GROUP BY region
),
totals AS (
  SELECT region, CAST(count(order_id) AS BIGINT) AS num_orders, {_money('amount')} AS total_revenue
  FROM completed GROUP BY region
),
regional AS (
  SELECT r.region, r.num_customers, CAST(COALESCE(t.num_orders, 0) AS BIGINT) AS num_orders,
         COALESCE(t.total_revenue, 0.0) AS total_revenue,
         CASE WHEN r.num_customers = 0 THEN NULL
              ELSE round_even(COALESCE(t.total_revenue, 0.0) / r.num_customers * 100, 0) / 100 END
           AS avg_revenue_per_customer
  FROM per_region r LEFT JOIN totals t ON r.region = t.region
)
"""

REGIONAL_ANALYSIS_SQL = _REGIONAL_CTE + " SELECT * FROM regional ORDER BY region"

MONTHLY_CATEGORY_REVENUE_SQL = ENRICHED_CTE + f"""
SELECT order_year_month, category, {_money('amount')} AS total_revenue,
       CAST(count(order_id) AS BIGINT) AS number_of_orders
FROM completed WHERE order_year_month IS NOT NULL GROUP BY order_year_month, category"""

MONTHLY_REGION_REVENUE_SQL = ENRICHED_CTE + f"""
SELECT order_year_month, region, {_money('amount')} AS total_revenue,
       CAST(count(order_id) AS BIGINT) AS num_orders,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS num_customers
FROM completed WHERE order_year_month IS NOT NULL GROUP BY order_year_month, region"""

CHURN_BY_REGION_SQL = ENRICHED_CTE + """
SELECT c.region, CAST(count(*) AS BIGINT) AS customers,
       CAST(count_if(a.customer_id IS NULL) AS BIGINT) AS churned,
       count_if(a.customer_id IS NULL) / count(*) AS churn_rate
FROM customers_clean c LEFT JOIN active a ON c.customer_id = a.customer_id
WHERE c.customer_id IS NOT NULL GROUP BY c.region"""

REVENUE_RECONCILIATION_SQL = _REGIONAL_CTE + f""",
parts AS (
  SELECT {_money('amount')} AS completed_revenue,
         {_money("CASE WHEN order_year_month IS NULL THEN amount END")} AS undated_revenue,
         {_money("CASE WHEN region IS NULL THEN amount END")} AS unmatched_customer_revenue
  FROM completed
),
sums AS (
  SELECT
    (SELECT COALESCE(sum(v), 0.0) FROM (SELECT {_money('amount')} AS v FROM completed
       WHERE order_year_month IS NOT NULL GROUP BY order_year_month)) AS monthly_total,
    (SELECT COALESCE(sum(v), 0.0) FROM (SELECT {_money('amount')} AS v FROM completed GROUP BY category))
      AS category_total,
    (SELECT COALESCE(sum(total_revenue), 0.0) FROM regional) AS regional_total
)
SELECT completed_revenue, monthly_total, undated_revenue, category_total, regional_total,
       unmatched_customer_revenue,
       abs(completed_revenue - (monthly_total + undated_revenue)) <= 1e-9 * greatest(abs(completed_revenue), 1e-300)
       AND abs(completed_revenue - category_total) <= 1e-9 * greatest(abs(completed_revenue), 1e-300)
       AND abs(completed_revenue - (regional_total + unmatched_customer_revenue))
           <= 1e-9 * greatest(abs(completed_revenue), 1e-300) AS balanced
FROM parts, sums"""

RAW_NULL_PROFILE_SQL = " UNION ALL ".join(
    [
        f"SELECT '{table}' AS table_name, '{col}' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, "
        f"CAST(count_if({col} IS NULL) AS BIGINT) AS null_count, "
        + (f"CAST(count_if({col} IN ({_TOKENS})) AS BIGINT)" if is_text else "CAST(0 AS BIGINT)")
        + f" AS token_count FROM {table}"
        for table, cols in (
            ("customer_records", [("customer_id", False), ("name", True), ("email", True), ("region", True),
                                  ("signup_date", True), ("source", True), ("loaded_at", False)]),
            ("order_records", [("order_id", False), ("customer_id", False), ("product", True), ("amount", True),
                               ("order_date", True), ("status", True), ("ingested_at", False),
                               ("source_file", True)]),
        )
        for col, is_text in cols
    ]
)

CLEANING_RUN_SQL = "WITH " + CUSTOMERS_CLEAN_CTE + "," + ORDERS_CLEAN_CTE + " " + " UNION ALL ".join(
    [
        f"SELECT '{label}' AS table_name, '{col}' AS column_name, "
        f"(SELECT CAST(count(*) AS BIGINT) FROM {raw}) AS rows_before, CAST(count(*) AS BIGINT) AS rows_after, "
        f"CAST(count_if({col} IS NULL) AS BIGINT) AS null_count FROM {clean}"
        for label, raw, clean, cols in (
            ("customers", "customer_records", "customers_clean",
             ["customer_id", "name", "email", "region", "signup_date", "source", "loaded_at", "is_valid_email"]),
            ("orders", "order_records", "orders_clean",
             ["order_id", "customer_id", "product", "amount", "order_date", "status", "ingested_at",
              "source_file", "order_year_month"]),
        )
        for col in cols
    ]
)

ANALYSIS_RUN_SQL = ENRICHED_CTE + """
SELECT CAST((SELECT count_if(name IS NULL) FROM orders_with_customers) AS BIGINT) AS no_customer,
       CAST((SELECT count_if(product_id IS NULL) FROM enriched) AS BIGINT) AS no_product"""

FULL_REFRESH_SQL = _REGIONAL_CTE + """
SELECT 'customers_clean' AS output_name, CAST(count(*) AS BIGINT) AS row_count FROM customers_clean
UNION ALL SELECT 'orders_clean', CAST(count(*) AS BIGINT) FROM orders_clean
UNION ALL SELECT 'monthly_revenue', CAST(count(DISTINCT order_year_month) AS BIGINT) FROM completed
UNION ALL SELECT 'top_customers', CAST(least(10, count(DISTINCT customer_id)) AS BIGINT) FROM completed
  WHERE customer_id IS NOT NULL
UNION ALL SELECT 'category_performance', CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT category FROM completed)
UNION ALL SELECT 'regional_analysis', CAST(count(*) AS BIGINT) FROM regional"""

UPSERT_CUSTOMERS_SQL = CLEAN_CUSTOMERS_SQL

# The lazy reports return what the writing runs report.
CLEANING_REPORT_SQL = CLEANING_RUN_SQL
MERGE_REPORT_SQL = ANALYSIS_RUN_SQL

# Dashboard feed --------------------------------------------------------------------------------


def _first(*aliases):
    return "COALESCE(" + ", ".join(aliases) + ")" if len(aliases) > 1 else aliases[0]


CONFORM_REVENUE_RECORDS_SQL = f"""
SELECT record_id, COALESCE({_first('order_year_month', 'month', 'date', 'period')}, '') AS month,
       {_loose_number(_first('total_revenue', 'revenue', 'total', 'value'))} AS revenue
FROM api_records WHERE report = 'revenue'"""

CONFORM_CUSTOMER_RECORDS_SQL = f"""
SELECT record_id,
       COALESCE({_first('customer_name', 'customer', 'name')}, '') AS name,
       COALESCE({_first('region', 'customer_region', 'area')}, '') AS region,
       {_loose_number(_first('total_spend', 'spend', 'total'))} AS total_spend,
       {_loose_number(_first('order_count', 'orders'))} AS order_count,
       COALESCE({_first('churn_status', 'churned', 'churn')}, '') AS churn
FROM api_records WHERE report = 'top-customers'"""

CONFORM_CATEGORY_RECORDS_SQL = f"""
SELECT record_id, COALESCE({_first('category', 'name')}, '') AS category,
       {_loose_number(_first('total_revenue', 'revenue', 'total', 'value'))} AS revenue
FROM api_records WHERE report = 'categories'"""

CONFORM_REGION_RECORDS_SQL = f"""
SELECT record_id, COALESCE({_first('region', 'name')}, '') AS region,
       {_loose_number(_first('total_revenue', 'revenue', 'total'))} AS revenue,
       {_loose_number(_first('num_orders', 'orders', 'order_count'))} AS orders
FROM api_records WHERE report = 'regions'"""


def _month_day(c):
    return (f"COALESCE(CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-(0[1-9]|1[0-2])') "
            f"THEN CAST(try_strptime({c} || '-01', '%Y-%m-%d') AS DATE) END, "
            f"CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN CAST(try_strptime({c}, '%Y-%m-%d') AS DATE) END)")


PARSE_LOOSE_NUMBERS_SQL = " UNION ALL ".join(
    f"SELECT record_id, '{f}' AS field, {f} AS text, {_loose_number(f)} AS number "
    f"FROM api_records WHERE {f} IS NOT NULL"
    for f in ("total_revenue", "revenue", "total", "value", "total_spend", "spend", "order_count", "orders",
              "num_orders")
)

PARSE_MONTHS_SQL = " UNION ALL ".join(
    f"SELECT record_id, '{f}' AS field, {f} AS text, {_month_day(f)} AS month_day "
    f"FROM api_records WHERE {f} IS NOT NULL"
    for f in ("order_year_month", "month", "date", "period")
)

FILTER_MONTH_RANGE_SQL = f"""
SELECT * FROM ({CONFORM_REVENUE_RECORDS_SQL})
WHERE {_month_day('month')} >= DATE '2023-01-01' AND {_month_day('month')} <= DATE '2024-06-01'"""

SEARCH_CUSTOMER_NAME_SQL = f"""
SELECT * FROM ({CONFORM_CUSTOMER_RECORDS_SQL}) WHERE contains(lower(name), 'ka')"""

SORT_CUSTOMER_RECORDS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total_spend DESC, record_id ASC) AS BIGINT) AS position, *
FROM ({CONFORM_CUSTOMER_RECORDS_SQL})"""

# ---------------------------------------------------------------------------------------------
# Customer history and what lies behind the revenue
# ---------------------------------------------------------------------------------------------

_HISTORY_CTE = """,
versions AS (
  SELECT * FROM customers_normalized WHERE customer_id IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY customer_id, loaded_at
    ORDER BY signup_date DESC NULLS LAST, name ASC NULLS LAST, email ASC NULLS LAST, region ASC NULLS LAST,
             source ASC NULLS LAST) = 1
),
changes AS (
  SELECT * FROM versions
  WINDOW w AS (PARTITION BY customer_id ORDER BY loaded_at)
  QUALIFY row_number() OVER w = 1 OR name IS DISTINCT FROM lag(name) OVER w
    OR email IS DISTINCT FROM lag(email) OVER w OR region IS DISTINCT FROM lag(region) OVER w
),
history AS (
  SELECT customer_id, name, email, region, loaded_at AS valid_from,
         lead(loaded_at) OVER (PARTITION BY customer_id ORDER BY loaded_at) AS valid_to
  FROM changes
)"""

CUSTOMER_HISTORY_SQL = "WITH " + CUSTOMERS_NORMALIZED_CTE + _HISTORY_CTE + """
SELECT *, valid_to IS NULL AS is_current FROM history"""

REVENUE_BY_REGION_AT_ORDER_SQL = ENRICHED_CTE + _HISTORY_CTE + f"""
SELECT region_at_order, region, CAST(count(order_id) AS BIGINT) AS num_orders, {_money('amount')} AS total_revenue
FROM (
  SELECT region, order_id, amount, CASE WHEN order_date IS NOT NULL THEN COALESCE(
    (SELECT max_by(h.region, h.valid_from) FROM history h WHERE h.customer_id = c.customer_id
     AND epoch_us(h.valid_from) < epoch_us(CAST(c.order_date + 1 AS TIMESTAMP))),
    (SELECT min_by(h.region, h.valid_from) FROM history h WHERE h.customer_id = c.customer_id)) END AS region_at_order
  FROM completed c)
GROUP BY region_at_order, region"""

BOUGHT_TOGETHER_SQL = ENRICHED_CTE + """,
buyers AS (SELECT DISTINCT customer_id, product_name FROM completed WHERE customer_id IS NOT NULL AND product_name IS NOT NULL),
sizes AS (SELECT product_name, count(*) AS size FROM buyers GROUP BY product_name),
pairs AS (
  SELECT a.product_name, b.product_name AS companion, count(*) AS common_buyers
  FROM buyers a JOIN buyers b ON a.customer_id = b.customer_id AND a.product_name <> b.product_name GROUP BY ALL
),
rated AS (
  SELECT p.*, common_buyers / (a.size + b.size - common_buyers) AS overlap
  FROM pairs p JOIN sizes a USING (product_name) JOIN sizes b ON b.product_name = companion
)
SELECT product_name, CAST(row_number() OVER w AS INT) AS position, companion, common_buyers, overlap
FROM rated
WINDOW w AS (PARTITION BY product_name ORDER BY overlap DESC, companion)
QUALIFY row_number() OVER w <= 10"""

REVENUE_BY_ARRIVAL_SQL = ENRICHED_CTE + f""",
arrived AS (
  SELECT order_year_month, strftime(make_timestamp(epoch_us(ingested_at)), '%Y-%m') AS arrival_month,
         count(order_id) AS num_orders, SUM(CAST(COALESCE(amount, 0) AS DECIMAL(38,10))) AS added
  FROM completed WHERE order_year_month IS NOT NULL GROUP BY ALL
)
SELECT order_year_month, arrival_month, num_orders, CAST(added AS DOUBLE) AS added_revenue,
       CAST(SUM(added) OVER (PARTITION BY order_year_month ORDER BY arrival_month) AS DOUBLE) AS known_revenue
FROM arrived"""

_CURRENT_CTE = """,
flagged AS (
  SELECT *, order_id IS NULL OR row_number() OVER (
    PARTITION BY order_id
    ORDER BY ingested_at DESC NULLS LAST, customer_id ASC NULLS LAST, product ASC NULLS LAST, amount ASC NULLS LAST,
             order_date ASC NULLS LAST, status ASC NULLS LAST, source_file ASC NULLS LAST) = 1 AS is_current
  FROM orders_clean
)"""

OVERCOUNTED_REVENUE_SQL = ENRICHED_CTE + _CURRENT_CTE + f""",
reported AS (
  SELECT order_year_month, {_money('amount')} AS reported_revenue FROM completed
  WHERE order_year_month IS NOT NULL GROUP BY order_year_month
)
SELECT order_year_month, any_value(reported_revenue) AS reported_revenue, {_money('amount')} AS order_revenue,
       {_money('CASE WHEN is_current THEN amount END')} AS net_revenue
FROM flagged JOIN reported USING (order_year_month) WHERE status = 'completed' GROUP BY order_year_month"""

COHORT_RETENTION_SQL = ENRICHED_CTE + f""",
bought AS (
  SELECT *, min(order_year_month) OVER (PARTITION BY customer_id) AS cohort_month
  FROM completed WHERE customer_id IS NOT NULL AND order_year_month IS NOT NULL
),
sizes AS (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM bought GROUP BY cohort_month)
SELECT cohort_month,
       CAST(date_diff('month', CAST(cohort_month || '-01' AS DATE), CAST(order_year_month || '-01' AS DATE)) AS INT) AS months_since,
       any_value(cohort_size) AS cohort_size, count(DISTINCT customer_id) AS active_customers,
       count(DISTINCT customer_id) / any_value(cohort_size) AS retention, {_money('amount')} AS total_revenue
FROM bought JOIN sizes USING (cohort_month) GROUP BY cohort_month, order_year_month"""

MEND_PRODUCT_NAMES_SQL = "WITH " + ORDERS_CLEAN_CTE + f"""
SELECT product,
       (SELECT min(product_name) FROM products p WHERE lower({_strip('product_name')}) = lower({_strip('o.product')})) AS suggestion,
       count(*) AS num_orders, {_money("CASE WHEN status = 'completed' THEN amount END")} AS lost_revenue
FROM orders_clean o
WHERE product IS NOT NULL AND product NOT IN (SELECT product_name FROM products WHERE product_name IS NOT NULL)
GROUP BY product"""

STATUS_CHANGES_SQL = "WITH " + ORDERS_CLEAN_CTE + f""",
versions AS (
  SELECT * FROM orders_clean WHERE order_id IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY order_id, ingested_at
    ORDER BY customer_id ASC NULLS LAST, product ASC NULLS LAST, amount ASC NULLS LAST, order_date ASC NULLS LAST,
             status ASC NULLS LAST, source_file ASC NULLS LAST) = 1
),
compared AS (
  SELECT *, lag(status) OVER w AS from_status, row_number() OVER w = 1 AS is_first,
         row_number() OVER w = 1 OR status IS DISTINCT FROM lag(status) OVER w AS starts
  FROM versions WINDOW w AS (PARTITION BY order_id ORDER BY ingested_at)
),
runs AS (
  SELECT *, max(CASE WHEN starts THEN ingested_at END) OVER (
    PARTITION BY order_id ORDER BY ingested_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS since
  FROM compared
)
SELECT from_status, status AS to_status, count(*) AS num_changes,
       avg((epoch_us(ingested_at) - epoch_us(since)) / 86400000000) AS avg_days, {_money('amount')} AS total_amount
FROM runs WHERE starts AND NOT is_first GROUP BY from_status, status"""

# ---------------------------------------------------------------------------------------------
# Mended orders
# ---------------------------------------------------------------------------------------------

_TYPED = (f"CASE WHEN o.amount IS NULL AND regexp_full_match({_strip('o.amount_text')}, "
          r"'(-?\$?|\$-)([0-9]+|[0-9]{1,3}(,[0-9]{3})+)(\.[0-9]+)?') "
          f"THEN TRY_CAST(regexp_replace({_strip('o.amount_text')}, '[$,]', '', 'g') AS DOUBLE) END")

_ORDER_TEXTS_CTE = f""",
order_texts AS (
  SELECT o.* EXCLUDE (amount), COALESCE(o.amount, m.median_amount) AS amount, {_TYPED} AS typed,
         o.amount IS NULL AND o.amount_text IS NOT NULL AS rejected, strftime(o.order_date, '%Y-%m') AS order_year_month
  FROM orders_parsed o LEFT JOIN product_medians m ON o.product = m.product
)"""

MEND_AMOUNTS_SQL = "WITH " + ORDERS_CLEAN_CTE + _ORDER_TEXTS_CTE + f"""
SELECT order_year_month, count(typed) AS mended, count(*) - count(typed) AS unreadable,
       {_money('CASE WHEN typed IS NOT NULL THEN amount END')} AS filled_revenue, {_money('typed')} AS mended_revenue
FROM order_texts WHERE status = 'completed' AND rejected GROUP BY order_year_month"""

MENDED_REPORTS_SQL = ENRICHED_CTE + _ORDER_TEXTS_CTE + f""",
mended AS (
  SELECT status, COALESCE(typed, amount) AS amount,
         CASE WHEN product IN (SELECT product_name FROM products WHERE product_name IS NOT NULL) THEN product
              ELSE COALESCE((SELECT min(product_name) FROM products p
                             WHERE lower({_strip('p.product_name')}) = lower({_strip('t.product')})), product) END AS product
  FROM order_texts t
  QUALIFY order_id IS NULL OR row_number() OVER (
    PARTITION BY order_id
    ORDER BY ingested_at DESC, customer_id ASC NULLS LAST, t.product ASC NULLS LAST, t.amount ASC NULLS LAST,
             order_date ASC NULLS LAST, status ASC NULLS LAST, source_file ASC NULLS LAST, amount_text ASC NULLS LAST) = 1
),
listed AS (SELECT * FROM products QUALIFY row_number() OVER (PARTITION BY product_name ORDER BY product_id) = 1),
both_sides AS (
  SELECT category, amount AS before, NULL AS after FROM completed
  UNION ALL
  SELECT category, NULL, amount FROM mended LEFT JOIN listed ON product IS NOT DISTINCT FROM product_name
  WHERE status = 'completed'
)
SELECT category, {_money('before')} AS reported_revenue, {_money('after')} AS mended_revenue
FROM both_sides GROUP BY category"""

# ---------------------------------------------------------------------------------------------
# Customers as people, and the dashboard feed against the reports
# ---------------------------------------------------------------------------------------------

MERGE_DUPLICATE_CUSTOMERS_SQL = "WITH RECURSIVE " + CUSTOMERS_NORMALIZED_CTE + f""",
addresses AS (
  SELECT DISTINCT customer_id, CASE WHEN is_valid_email THEN lower({_strip('email')}) END AS address
  FROM customers_normalized WHERE customer_id IS NOT NULL
),
links AS (SELECT DISTINCT a.customer_id, b.customer_id AS other FROM addresses a JOIN addresses b USING (address)),
reached AS (
  SELECT customer_id, customer_id AS other FROM addresses
  UNION
  SELECT r.customer_id, l.other FROM reached r JOIN links l ON r.other = l.customer_id
)
SELECT customer_id, min(other) AS person_id, count(*) AS num_ids FROM reached GROUP BY customer_id"""

CUSTOMER_SCORES_SQL = ENRICHED_CTE + f""",
buyers AS (
  SELECT customer_id, max(order_date) AS last_order_date, count(order_id) AS num_orders, {_money('amount')} AS total_spend
  FROM completed WHERE customer_id IS NOT NULL GROUP BY customer_id
)
SELECT *,
       CAST(1 + 5 * (rank() OVER (ORDER BY last_order_date NULLS FIRST) - 1) // count(*) OVER () AS INT) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY num_orders) - 1) // count(*) OVER () AS INT) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY round(total_spend, 4)) - 1) // count(*) OVER () AS INT) AS spend_score
FROM buyers"""

DASHBOARD_FEED_CHECK_SQL = _REGIONAL_CTE + f""",
served AS (
  SELECT 'revenue' AS report, record_id, strftime({_month_day('month')}, '%Y-%m') AS label, revenue
  FROM ({CONFORM_REVENUE_RECORDS_SQL}) WHERE {_month_day('month')} IS NOT NULL
  UNION ALL SELECT 'categories', record_id, category, revenue FROM ({CONFORM_CATEGORY_RECORDS_SQL})
  UNION ALL SELECT 'regions', record_id, region, revenue FROM ({CONFORM_REGION_RECORDS_SQL})
),
latest_served AS (
  SELECT s.report, producer, label, s.revenue AS served_revenue
  FROM served s JOIN api_records USING (record_id)
  QUALIFY row_number() OVER (PARTITION BY s.report, producer, label ORDER BY fetched_at DESC, record_id DESC) = 1
),
figures AS (
  SELECT 'revenue' AS report, order_year_month AS label, {_money('amount')} AS report_revenue
  FROM completed WHERE order_year_month IS NOT NULL GROUP BY order_year_month
  UNION ALL SELECT 'categories', COALESCE(category, ''), {_money('amount')} FROM completed GROUP BY COALESCE(category, '')
  UNION ALL SELECT 'regions', region, total_revenue FROM regional
),
expected AS (SELECT * FROM (SELECT DISTINCT report, producer FROM api_records) JOIN figures USING (report))
SELECT report, producer, label, served_revenue, report_revenue,
       COALESCE(abs(served_revenue - report_revenue) < 0.01, false) AS agrees
FROM latest_served FULL JOIN expected USING (report, producer, label)"""
