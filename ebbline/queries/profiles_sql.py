"""DuckDB SQL for the exact profiling queries."""

from ebbline.queries.orders_sql import CLEAN_ORDERS, EXACT_SPEND, REFERENCE_TIME

MONTHLY_VOLUME = f"""
WITH sold AS (SELECT date_trunc('month', invoice_date) AS month_start, customer_id FROM ({CLEAN_ORDERS})),
calendar AS (
    SELECT unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH)) AS month_start FROM sold
)
SELECT strftime(month_start, '%Y-%m') AS year_month, count(customer_id) AS n
FROM calendar LEFT JOIN sold USING (month_start) GROUP BY ALL
"""

DATASET_PROFILE = f"""
SELECT 'order_lines' AS source, count(*) AS row_count, count(DISTINCT customer_id) AS customers,
       min(invoice_date)::DATE AS period_start, max(invoice_date)::DATE AS period_end,
       (SELECT floor(median(n))::BIGINT FROM ({MONTHLY_VOLUME})) AS median_monthly_rows,
       {EXACT_SPEND} / count(*) AS mean_amount, median(sales_amount) AS median_amount
FROM ({CLEAN_ORDERS})
"""

COHORT_RETENTION = f"""
WITH cohorts AS (
    SELECT customer_id, date_trunc('month', min(invoice_date)) AS joined, count(*) OVER (PARTITION BY joined) AS size
    FROM ({CLEAN_ORDERS}) GROUP BY customer_id
)
SELECT strftime(joined, '%Y-%m') AS cohort, date_diff('month', joined, invoice_date)::INT AS months_later,
       count(DISTINCT customer_id) AS customers, customers / any_value(size) AS retention, {EXACT_SPEND} AS sales_amount
FROM ({CLEAN_ORDERS}) JOIN cohorts USING (customer_id) GROUP BY cohort, months_later
"""

RECENCY_STATUS = f"""
SELECT *, date_sub('day', last_purchase, {REFERENCE_TIME}) AS recency,
       (date_sub('day', last_purchase, {REFERENCE_TIME}) > 90)::INT AS churned
FROM (SELECT customer_id, max(invoice_date) AS last_purchase FROM ({CLEAN_ORDERS}) GROUP BY ALL)
"""

RECENCY_HISTOGRAM = f"""
WITH status AS ({RECENCY_STATUS}),
extent AS (
    SELECT if(min(recency) = max(recency), 0.5, 0) AS padding,
           min(recency) - padding AS lo, max(recency) + padding AS hi
    FROM status HAVING count(*) > 0
),
bins AS (SELECT lo, hi, unnest(generate_series(1, 40))::INT AS bin FROM extent)
SELECT bin, (lo + (bin - 1) * (hi - lo) / 40)::DOUBLE AS lower_edge, (lo + bin * (hi - lo) / 40)::DOUBLE AS upper_edge,
       count(recency) AS customers
FROM bins LEFT JOIN status
  ON (recency - lo) * 40 >= (bin - 1) * (hi - lo) AND (recency - lo) * 40 < bin * (hi - lo) + (bin = 40)::INT
GROUP BY ALL
"""

CLASS_BALANCE = f"""
WITH counts AS (
    SELECT if(churned = 1, 'Churned', 'Active') AS status, count(*) AS customers FROM ({RECENCY_STATUS}) GROUP BY ALL
),
shares AS (SELECT *, round_even(1000 * customers / sum(customers) OVER (), 0) AS per_mille FROM counts)
SELECT status, customers, per_mille / 1000 AS proportion, per_mille / 10 AS pct FROM shares
"""
