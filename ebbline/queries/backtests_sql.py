"""DuckDB reference SQL for the backtests, built by repeating the single-cutoff queries for each cutoff."""

from ebbline.queries.customers_sql import CUSTOMER_TABLE, features_at, segments_at
from ebbline.queries.orders_sql import CLEAN_ORDERS, REFERENCE_TIME
from ebbline.queries.scoring_sql import SNAPSHOT_CUTOFFS, SNAPSHOT_SCORES

ROLLING_CUTOFF_FEATURES = " UNION ALL ".join(f"""
SELECT {snapshot} AS snapshot, customer_id, {cutoff} AS cutoff_time, * EXCLUDE (customer_id)
FROM ({features_at(cutoff)})
""" for snapshot, cutoff in enumerate(SNAPSHOT_CUTOFFS))

FEATURE_DRIFT = f"""
WITH stacked AS (
    UNPIVOT (SELECT * EXCLUDE (customer_id, cutoff_time, churned) FROM ({ROLLING_CUTOFF_FEATURES}) WHERE snapshot < 2)
    ON COLUMNS(* EXCLUDE (snapshot)) INTO NAME feature VALUE amount
),
sorted AS (SELECT feature, list(amount ORDER BY amount) AS amounts FROM stacked WHERE snapshot = 1 GROUP BY ALL),
positions AS (SELECT *, (len(amounts) - 1) * unnest(range(1, 10)) AS tenths FROM sorted),
deciles AS (
    SELECT feature, amounts[tenths // 10 + 1] AS low, low + (amounts[(tenths + 9) // 10 + 1] - low) * (tenths % 10 / 10)
           AS edge
    FROM positions
),
bins AS (
    SELECT feature, len(list_filter(edges, lambda edge: edge < amount)) AS bin,
           count(*) FILTER (snapshot = 1) + 0.5 AS earlier, count(*) FILTER (snapshot = 0) + 0.5 AS later
    FROM stacked JOIN (SELECT feature, list(edge) AS edges FROM deciles GROUP BY ALL) USING (feature) GROUP BY ALL
),
shares AS (
    SELECT feature, earlier / sum(earlier) OVER whole AS p, later / sum(later) OVER whole AS q
    FROM bins WINDOW whole AS (PARTITION BY feature)
)
SELECT feature, avg(amount) FILTER (snapshot = 1) AS baseline_mean, avg(amount) FILTER (snapshot = 0) AS current_mean,
       stability_index, stability_index > 0.25 AS drifted
FROM stacked JOIN (SELECT feature, sum((q - p) * ln(q / p)) AS stability_index FROM shares GROUP BY ALL) USING (feature)
GROUP BY feature, stability_index
"""

SAVED_MODEL_BACKTEST = f"""
SELECT snapshot, risk_band, count(*) AS customers, sum(churned)::BIGINT AS churners, avg(churned) AS churn_rate,
       avg(round(risk_score * 10000)) / 10000 AS avg_score, avg(churned) / nullif(any_value(overall), 0) AS lift
FROM (SELECT *, avg(churned) OVER (PARTITION BY snapshot) AS overall FROM ({SNAPSHOT_SCORES})) GROUP BY ALL
"""

CHURN_WINDOW_SENSITIVITY = f"""
WITH repeated AS (SELECT *, unnest([30, 60, 90, 120, 180]) AS churn_days FROM ({CLEAN_ORDERS})),
dated AS (SELECT *, {REFERENCE_TIME} - to_days(churn_days) AS cutoff_time FROM repeated),
flags AS (
    SELECT churn_days, cutoff_time, customer_id, count(*) FILTER (invoice_date <= cutoff_time) AS n,
           max(invoice_date) <= cutoff_time AS silent,
           date_sub('day', max(invoice_date) FILTER (invoice_date <= cutoff_time), cutoff_time) > churn_days AS stale
    FROM dated GROUP BY churn_days, cutoff_time, customer_id
)
SELECT churn_days, cutoff_time, count(*) FILTER (n > 0) AS customers, count(*) FILTER (silent) AS churned_future,
       count(*) FILTER (stale AND n < 5) AS churned_past, count(*) FILTER (silent AND stale AND n < 5) AS churned_both,
       churned_future / nullif(customers, 0) AS churn_rate
FROM flags GROUP BY churn_days, cutoff_time
"""

SEGMENT_MIGRATION = f"""
SELECT coalesce(earlier.segment, 'New') AS from_segment, later.segment AS to_segment, count(*) AS customers,
       sum(churned)::BIGINT AS churners, avg(churned) AS churn_rate
FROM ({CUSTOMER_TABLE}) AS later LEFT JOIN ({segments_at(SNAPSHOT_CUTOFFS[1])}) AS earlier USING (customer_id)
GROUP BY ALL
"""
