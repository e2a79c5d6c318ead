"""DuckDB SQL for the queries that score customers with saved models."""

from ebbline.queries.customers_sql import (
    CUSTOMER_TABLE,
    FEATURE_MATRIX,
    features_at,
    segments_at,
)
from ebbline.queries.orders_sql import CUTOFF_TIME, REFERENCE_TIME
from ebbline.queries.risk_sql import BAND_NAMES, risk_bands_sql


def _unpivot_features_sql(matrix_sql: str) -> str:
    return f"""
UNPIVOT (SELECT * EXCLUDE (churned), 1::DOUBLE AS intercept FROM ({matrix_sql}))
ON COLUMNS(* EXCLUDE (customer_id)) INTO NAME feature VALUE amount
"""


def scores_at_cutoff_sql(cutoff: str) -> str:
    """Build a query for the features, label, saved logistic model score and risk band at ``cutoff``, a SQL expression."""
    return risk_bands_sql(f"""
WITH matrix AS ({features_at(cutoff)}),
margins AS (
    SELECT customer_id, sum(weight * (amount - center) / spread ORDER BY feature) AS margin
    FROM ({_unpivot_features_sql("FROM matrix")}) JOIN model_terms USING (feature) GROUP BY ALL
)
SELECT matrix.*, 1 / (1 + exp(-coalesce(margin, 0))) AS score FROM matrix LEFT JOIN margins USING (customer_id)
""")


SNAPSHOT_CUTOFFS = [
    f"({CUTOFF_TIME} - INTERVAL {90 * snapshot} DAY)" for snapshot in range(4)
]

SNAPSHOT_SCORES = " UNION ALL ".join(
    f"SELECT {snapshot} AS snapshot, * FROM ({scores_at_cutoff_sql(cutoff)})"
    for snapshot, cutoff in enumerate(SNAPSHOT_CUTOFFS)
)

SAVED_MODEL_SCORES = f"""
SELECT customer_id, risk_score, risk_band, {REFERENCE_TIME}::DATE AS reference_date,
       'LogReg (baseline)' AS model_name, 'v1' AS model_version
FROM ({scores_at_cutoff_sql(CUTOFF_TIME)})
"""

CURRENT_SCORES = f"""
SELECT customer_id, recency::BIGINT AS recency, frequency_recent::BIGINT AS frequency_recent, risk_score, risk_band,
       {REFERENCE_TIME}::DATE AS reference_date
FROM ({scores_at_cutoff_sql(REFERENCE_TIME)})
"""

PROPOSED_ACTIONS = f"""
SELECT customer_id, segment, monetary, risk_score, risk_band, rule_id, action, if(isnan(cost), NULL, cost) AS cost,
       reference_date
FROM (SELECT * EXCLUDE (recency) FROM ({CURRENT_SCORES})) JOIN ({segments_at(REFERENCE_TIME)}) USING (customer_id)
LEFT JOIN campaign_playbook USING (segment, risk_band)
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY rule_id DESC) = 1
"""

PUBLISHED_SCORES = f"""
SELECT customer_id AS CustomerID, first_purchase AS FirstPurchase, last_purchase AS LastPurchase,
       frequency_lifetime AS FrequencyLifetime, monetary_lifetime AS MonetaryLifetime,
       frequency_recent AS FrequencyRecent, monetary_recent AS MonetaryRecent,
       share_Q1 AS ShareQ1, share_Q2 AS ShareQ2, share_Q3 AS ShareQ3, share_Q4 AS ShareQ4,
       frequency_future AS FrequencyFuture, monetary_future AS MonetaryFuture, recency AS Recency,
       days_since_first_purchase AS DaysSinceFirstPurchase, avg_order_value_lifetime AS AvgOrderValueLifetime,
       avg_order_value_recent AS AvgOrderValueRecent, is_weekly_buyer AS IsWeeklyBuyer, churned AS Churned,
       recency_rfm, frequency, monetary, R_score, F_score, M_score, RFM_sum, segment, frequency_future_rfm,
       churned_future, churned_past, risk_score AS RiskScore, risk_band AS RiskBand, reference_date AS ReferenceDate,
       model_name, model_version
FROM ({CUSTOMER_TABLE}) JOIN ({SAVED_MODEL_SCORES}) USING (customer_id)
"""

SCORE_LEDGER = f"""
SELECT *, (list_position({BAND_NAMES}, risk_band) > list_position({BAND_NAMES}, previous_band)) IS TRUE AS escalated
FROM (
    SELECT customer_id, arg_min(scores.risk_score, snapshot) AS risk_score,
           arg_min(scores.risk_band, snapshot) AS risk_band,
           max(scores.risk_band) FILTER (snapshot = 1) AS previous_band, count(*)::INT AS runs
    FROM ({SNAPSHOT_SCORES}) AS scores GROUP BY customer_id
)
"""

SAVED_TREE_SCORES = f"""
WITH RECURSIVE matrix AS MATERIALIZED ({FEATURE_MATRIX}),
amounts AS MATERIALIZED ({_unpivot_features_sql("FROM matrix")}),
nodes AS (
    SELECT tree_id, generate_subscripts(nodes, 1) - 1 AS pos, unnest(nodes, recursive := true) FROM model_trees
),
walk AS (
    SELECT customer_id, unnest((SELECT list(tree_id) FROM model_trees)) AS tree_id, 0 AS pos FROM matrix
    UNION ALL
    SELECT customer_id, tree_id, if(amount <= threshold, left_pos, right_pos)
    FROM walk JOIN nodes USING (tree_id, pos) JOIN amounts USING (customer_id, feature)
),
sums AS (
    SELECT customer_id, list_reduce(list(leaf_value ORDER BY tree_id), lambda total, leaf: total + leaf) AS total
    FROM walk JOIN nodes USING (tree_id, pos) WHERE feature IS NULL GROUP BY customer_id
)
SELECT customer_id, coalesce(total, 0) AS margin, 1 / (1 + exp(-margin)) AS score, churned
FROM matrix LEFT JOIN sums USING (customer_id)
"""
