"""DuckDB SQL for the risk queries, using plain window functions and a range join of purchases to month ends."""

from ebbline.queries.customers_sql import RFM_SEGMENTS
from ebbline.queries.orders_sql import CLEAN_ORDERS, EXACT_SPEND, HISTORY

BAND_NAMES = "['Low', 'Medium', 'High', 'Critical']"


def risk_bands_sql(scores_sql: str, partition_by: str = "true") -> str:
    """Build SQL assigning ranks and risk bands per partition. ``scores_sql`` must return ``customer_id`` and ``score``."""
    return f"""
SELECT *, round_even(score * 10000, 0) / 10000 AS risk_score,
       CASE WHEN risk_rank / n <= 0.60 THEN 'Low' WHEN risk_rank / n <= 0.85 THEN 'Medium'
            WHEN risk_rank / n <= 0.95 THEN 'High' ELSE 'Critical' END AS risk_band
FROM (
    SELECT *, row_number() OVER (PARTITION BY {partition_by} ORDER BY score, customer_id) AS risk_rank,
           count(*) OVER (PARTITION BY {partition_by}) AS n
    FROM ({scores_sql})
)
"""


def _month_ends_sql(transactions_sql: str) -> str:
    return f"""
SELECT ReferenceDate, strftime(ReferenceDate, '%Y-%m') AS YearMonth
FROM (
    SELECT unnest(generate_series(min(invoice_date), max(invoice_date), INTERVAL 1 DAY)) AS ReferenceDate
    FROM ({transactions_sql})
)
WHERE ReferenceDate::DATE = last_day(ReferenceDate)
"""


MODEL_SCORES = """
SELECT model_name, customer_id, fold, churned,
       CASE WHEN isfinite(probability) THEN probability WHEN probability = 'inf' THEN 1 ELSE 0 END AS score
FROM model_outputs WHERE probability IS NOT NULL
"""

CHURN_PROBABILITIES = """
WITH ranged AS (
    SELECT *, min(margin) FILTER (isfinite(margin)) OVER per_model AS lo,
           max(margin) FILTER (isfinite(margin)) OVER per_model AS hi,
           coalesce(probability, margin, predicted) AS raw
    FROM model_outputs WINDOW per_model AS (PARTITION BY model_name)
)
SELECT model_name, customer_id,
       CASE WHEN NOT isfinite(raw) THEN (raw = 'inf')::DOUBLE
            WHEN probability IS NOT NULL OR margin IS NULL THEN raw
            WHEN hi = lo THEN 0 ELSE (margin - lo) / (hi - lo) END AS score,
       CASE WHEN probability IS NOT NULL THEN 'probability'
            WHEN margin IS NOT NULL THEN 'margin' ELSE 'predicted' END AS score_source,
       churned
FROM ranged WHERE raw IS NOT NULL
"""

RISK_BANDS = f"""
SELECT model_name, customer_id, risk_rank, risk_band, risk_score FROM ({risk_bands_sql(MODEL_SCORES, "model_name")})
"""

RISK_BAND_SUMMARY = f"""
WITH members AS ({RISK_BANDS}),
grid AS (SELECT DISTINCT model_name, unnest({BAND_NAMES}) AS risk_band, unnest([1, 2, 3, 4]) AS band_order FROM members)
SELECT model_name, risk_band, band_order, count(customer_id) AS n,
       round_even(sum(round(risk_score * 10000)) / count(customer_id), 0) / 10000 AS avg_score
FROM grid LEFT JOIN members USING (model_name, risk_band) GROUP BY ALL
"""

TOP_RISK_CUSTOMERS = f"""
WITH totals AS (
    SELECT customer_id, max(invoice_date) AS last_purchase, {EXACT_SPEND} AS spend FROM ({CLEAN_ORDERS}) GROUP BY ALL
)
SELECT model_name, row_number() OVER (PARTITION BY model_name ORDER BY score DESC, customer_id)::INT AS place,
       customer_id, score, last_purchase, coalesce(spend, 0) AS monetary
FROM ({MODEL_SCORES}) LEFT JOIN totals USING (customer_id) QUALIFY place <= 100
"""

SEGMENT_RISK_MATRIX = f"""
WITH members AS ({RISK_BANDS}),
grid AS (SELECT *, unnest((SELECT list(DISTINCT model_name) FROM members)) AS model_name FROM ({RFM_SEGMENTS}))
SELECT model_name, segment, coalesce(members.risk_band, 'Unclassified') AS risk_band, count(*) AS customers,
       sum(grid.monetary::DECIMAL(28, 4))::DOUBLE AS monetary, avg(recency) AS avg_recency,
       avg(round(risk_score * 10000)) / 10000 AS avg_score
FROM grid LEFT JOIN members USING (model_name, customer_id) GROUP BY ALL
"""

CHURN_TREND_SNAPSHOT = f"""
WITH finals AS (SELECT customer_id, max(invoice_date) AS last_purchase FROM ({HISTORY}) GROUP BY ALL),
rates AS (
    SELECT model_name, ReferenceDate, YearMonth, risk_band AS RiskBand, count(*) AS members,
           avg((date_sub('day', last_purchase, ReferenceDate) > 90)::INT) AS ChurnRate
    FROM finals JOIN ({RISK_BANDS}) USING (customer_id)
    JOIN ({_month_ends_sql(HISTORY)}) ON last_purchase <= ReferenceDate GROUP BY ALL
),
grid AS (SELECT DISTINCT model_name, ReferenceDate, YearMonth, unnest({BAND_NAMES}) AS RiskBand FROM rates)
SELECT grid.*, coalesce(members, 0) AS Customers, ChurnRate
FROM grid LEFT JOIN rates USING (model_name, ReferenceDate, YearMonth, RiskBand)
"""

CHURN_TREND_ASOF = f"""
WITH latest AS (
    SELECT customer_id, ReferenceDate, YearMonth, max(invoice_date) AS last_purchase
    FROM ({CLEAN_ORDERS}) JOIN ({_month_ends_sql(CLEAN_ORDERS)}) ON invoice_date <= ReferenceDate GROUP BY ALL
)
SELECT model_name, ReferenceDate, YearMonth, risk_band AS RiskBand, count(*) AS Customers,
       avg((date_sub('day', last_purchase, ReferenceDate) > 90)::INT) AS ChurnRate
FROM latest JOIN ({RISK_BANDS}) USING (customer_id) GROUP BY ALL
"""
