"""DuckDB reference SQL for the customer queries, written as joins of separate aggregations."""

from ebbline.queries.orders_sql import CLEAN_ORDERS, CUTOFF_TIME, EXACT_SPEND


def activity_at(cutoff: str) -> str:
    """Build the customer activity and churn label query for a cutoff given as a SQL expression."""
    return f"""
WITH dated AS (SELECT *, {cutoff} AS cutoff FROM ({CLEAN_ORDERS})),
lifetime AS (
    SELECT customer_id, cutoff, min(invoice_date) AS first_purchase, max(invoice_date) AS last_purchase,
           count(*) AS n, {EXACT_SPEND} AS spend,
           avg((quarter(invoice_date) = 1)::INT) AS share_Q1, avg((quarter(invoice_date) = 2)::INT) AS share_Q2,
           avg((quarter(invoice_date) = 3)::INT) AS share_Q3, avg((quarter(invoice_date) = 4)::INT) AS share_Q4
    FROM dated WHERE invoice_date <= cutoff GROUP BY ALL
),
recent AS (
    SELECT customer_id, count(*) AS n, {EXACT_SPEND} AS spend
    FROM dated WHERE invoice_date BETWEEN cutoff - INTERVAL 90 DAY AND cutoff GROUP BY ALL
),
future AS (
    SELECT customer_id, count(*) AS n, {EXACT_SPEND} AS spend
    FROM dated WHERE invoice_date > cutoff AND invoice_date <= cutoff + INTERVAL 90 DAY GROUP BY ALL
)
SELECT customer_id, first_purchase, last_purchase,
       lifetime.n AS frequency_lifetime, lifetime.spend AS monetary_lifetime,
       coalesce(recent.n, 0) AS frequency_recent, coalesce(recent.spend, 0) AS monetary_recent,
       share_Q1, share_Q2, share_Q3, share_Q4,
       coalesce(future.n, 0) AS frequency_future, coalesce(future.spend, 0) AS monetary_future,
       date_sub('day', last_purchase, cutoff) AS recency,
       date_sub('day', first_purchase, cutoff) AS days_since_first_purchase,
       lifetime.spend / lifetime.n AS avg_order_value_lifetime,
       coalesce(recent.spend / recent.n, 0) AS avg_order_value_recent,
       (coalesce(recent.n, 0) >= 12)::INT AS is_weekly_buyer,
       (future.n IS NULL)::INT AS churned
FROM lifetime LEFT JOIN recent USING (customer_id) LEFT JOIN future USING (customer_id)
"""


def features_at(cutoff: str) -> str:
    """Build the feature matrix query for a cutoff given as a SQL expression."""
    return f"""
SELECT customer_id, recency::DOUBLE AS recency, frequency_lifetime::DOUBLE AS frequency_lifetime,
       avg_order_value_lifetime, avg_order_value_recent,
       days_since_first_purchase::DOUBLE AS days_since_first_purchase, frequency_recent::DOUBLE AS frequency_recent,
       monetary_recent, is_weekly_buyer::DOUBLE AS is_weekly_buyer, share_Q1, share_Q2, share_Q3, share_Q4,
       ln(1 + monetary_lifetime) AS log_monetary_lifetime, churned
FROM ({activity_at(cutoff)})
"""


def segments_at(cutoff: str) -> str:
    """Build the RFM scores and segments query for a cutoff given as a SQL expression."""
    return f"""
WITH base AS (
    SELECT customer_id, recency, frequency_lifetime AS frequency, round(monetary_lifetime, 4) AS monetary
    FROM ({activity_at(cutoff)})
),
stacked AS (
    SELECT customer_id, unnest(['R', 'F', 'M']) AS measure, unnest([recency, frequency, monetary]) AS amount FROM base
),
quintiles AS (SELECT measure, quantile_cont(amount, [0, 0.2, 0.4, 0.6, 0.8, 1]) AS edges FROM stacked GROUP BY ALL),
buckets AS (
    SELECT customer_id, measure,
           CASE WHEN len(list_distinct(edges)) < 6 THEN 3
                ELSE 1 + len(list_filter(edges[2:5], lambda edge: edge < amount)) END::INT AS bucket
    FROM stacked JOIN quintiles USING (measure)
),
scores AS (
    SELECT customer_id, 6 - max(bucket) FILTER (measure = 'R') AS R_score,
           max(bucket) FILTER (measure = 'F') AS F_score, max(bucket) FILTER (measure = 'M') AS M_score
    FROM buckets GROUP BY ALL
)
SELECT *, R_score + F_score + M_score AS RFM_sum,
       CASE WHEN R_score + F_score + M_score >= 12 THEN 'Loyal'
            WHEN R_score >= 4 AND F_score >= 3 THEN 'Growth'
            WHEN R_score <= 2 AND F_score <= 2 THEN 'Inactive' ELSE 'Standard' END AS segment
FROM base JOIN scores USING (customer_id)
"""


LABELLED_ACTIVITY = activity_at(CUTOFF_TIME)
CUSTOMER_ACTIVITY = f"SELECT * EXCLUDE (churned) FROM ({LABELLED_ACTIVITY})"
FEATURE_MATRIX = features_at(CUTOFF_TIME)
RFM_SEGMENTS = segments_at(CUTOFF_TIME)

CHURN_LABELS = f"""
SELECT customer_id, frequency_future, churned AS churned_future,
       (recency > 90 AND frequency_lifetime < 5)::INT AS churned_past
FROM ({LABELLED_ACTIVITY})
"""

CUSTOMER_TABLE = f"""
SELECT activity.*, rfm.recency AS recency_rfm, frequency, monetary, R_score, F_score, M_score, RFM_sum, segment,
       flags.frequency_future AS frequency_future_rfm, churned_future, churned_past
FROM ({LABELLED_ACTIVITY}) AS activity
JOIN ({RFM_SEGMENTS}) AS rfm USING (customer_id)
JOIN ({CHURN_LABELS}) AS flags USING (customer_id)
"""

SEGMENT_DISTRIBUTION = f"""
SELECT segment, segment_order, customers, round_even(1000 * customers / sum(customers) OVER (), 0) / 10 AS pct
FROM (VALUES ('Loyal', 1), ('Growth', 2), ('Standard', 3), ('Inactive', 4)) AS segments(segment, segment_order)
LEFT JOIN (SELECT segment, count(*) AS customers FROM ({RFM_SEGMENTS}) GROUP BY ALL) USING (segment)
"""
