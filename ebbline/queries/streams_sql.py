"""DuckDB SQL for the expected output of the streaming jobs once all input has been processed."""

from ebbline.queries.evaluation_sql import LABELLED_SCORES, CONFUSION_MATRICES
from ebbline.queries.orders_sql import (
    CLEAN_ORDERS,
    EXACT_SPEND,
    PRICED_LINES,
    REFERENCE_TIME,
)
from ebbline.queries.profiles_sql import RECENCY_STATUS

LINE_OUTCOMES = f"""
SELECT invoice_no, stock_code, customer_id, invoice_date, received_at, sales_amount,
       CASE WHEN sales_amount < 0 THEN 'negative_amount' WHEN customer_id IS NULL THEN 'no_customer'
            WHEN invoice_date IS NULL THEN 'no_date' ELSE 'kept' END AS outcome
FROM ({PRICED_LINES})
"""

CUSTOMER_TOTALS = f"""
SELECT customer_id, min(invoice_date) AS first_purchase, last_purchase, count(*) AS frequency,
       {EXACT_SPEND} AS monetary, recency, churned
FROM ({CLEAN_ORDERS}) JOIN ({RECENCY_STATUS}) USING (customer_id) GROUP BY ALL
"""

MONTHLY_SALES = f"""
SELECT strftime(invoice_date, '%Y-%m') AS year_month, count(*) AS n, {EXACT_SPEND} AS sales_amount,
       count(*) FILTER (date_trunc('month', received_at) > invoice_date) AS late_rows
FROM ({CLEAN_ORDERS}) GROUP BY year_month
"""

ACTIVITY_SESSIONS = f"""
WITH gaps AS (
    SELECT *, invoice_date >= lag(invoice_date) OVER (PARTITION BY customer_id ORDER BY invoice_date) + INTERVAL 91 DAY
              AS is_return
    FROM ({CLEAN_ORDERS})
),
numbered AS (
    SELECT *, count(*) FILTER (is_return) OVER (PARTITION BY customer_id ORDER BY invoice_date) AS spell FROM gaps
)
SELECT customer_id, min(invoice_date) AS spell_start, max(invoice_date) AS spell_end, count(*) AS frequency,
       {EXACT_SPEND} AS monetary, max(invoice_date) <= {REFERENCE_TIME} - INTERVAL 91 DAY AS lapsed
FROM numbered GROUP BY customer_id, spell
"""

MONITORED_METRICS = f"""
SELECT model_name, tp, fp, fn, tn, coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1_05,
       avg(score) AS mean_score, avg(churned) AS churn_share
FROM ({LABELLED_SCORES}) JOIN ({CONFUSION_MATRICES}) USING (model_name) WHERE threshold_kind = 'default' GROUP BY ALL
"""
