"""DuckDB SQL for the evaluation queries. AUC is computed from rank sums rather than a threshold sweep."""

from ebbline.queries.risk_sql import CHURN_PROBABILITIES, MODEL_SCORES

LABELLED_SCORES = f"SELECT * FROM ({MODEL_SCORES}) WHERE churned IN (0, 1)"
LABELLED_PROBABILITIES = (
    f"SELECT * FROM ({CHURN_PROBABILITIES}) WHERE churned IN (0, 1)"
)


def _auc(scores_sql: str, group_by: str) -> str:
    return f"""
SELECT {group_by}, count(*) AS cases, sum(churned)::BIGINT AS churners,
       (sum(mid_rank * churned) - churners * (churners + 1) / 2) / nullif(churners * (cases - churners), 0) AS auc
FROM (
    SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank
    FROM ({scores_sql}) WINDOW rising AS (PARTITION BY {group_by} ORDER BY score)
)
GROUP BY {group_by}
"""


def _thresholds(scores_sql: str) -> str:
    return f"""
SELECT *, flagged - tp AS fp, tp / flagged AS p, if(positives = 0, 1, tp / positives) AS r,
       2 * p * r / (p + r + 1e-9) AS f1
FROM (
    SELECT DISTINCT model_name, score AS threshold, count(*) OVER falling AS flagged,
           (sum(churned) OVER falling)::BIGINT AS tp,
           sum(churned) OVER (PARTITION BY model_name) AS positives,
           sum(1 - churned) OVER (PARTITION BY model_name) AS negatives
    FROM ({scores_sql}) WINDOW falling AS (PARTITION BY model_name ORDER BY score DESC)
)
"""


def _best_threshold(scores_sql: str) -> str:
    return f"""
SELECT model_name, threshold, f1 FROM ({_thresholds(scores_sql)})
QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY f1 DESC, threshold) = 1
"""


def _precision_at_k(scores_sql: str) -> str:
    return f"""
SELECT model_name, k_percent, count(*) AS contacted, sum(churned)::BIGINT AS churners, avg(churned) AS precision_at_k
FROM (
    SELECT *, unnest([1, 5, 10, 25]) AS k_percent, count(*) OVER (PARTITION BY model_name) AS n,
           row_number() OVER (PARTITION BY model_name ORDER BY score DESC, customer_id) AS place
    FROM ({scores_sql})
)
WHERE place <= greatest(1, n * k_percent // 100) GROUP BY ALL
"""


FOLD_ROC_AUC = _auc(f"{LABELLED_SCORES} AND fold IS NOT NULL", "model_name, fold")
PRECISION_AT_K = _precision_at_k(LABELLED_SCORES)

MODEL_LEADERBOARD = f"""
SELECT *, row_number() OVER (ORDER BY auc_mean DESC, model_name)::INT AS place, place = 1 AS selected
FROM (
    SELECT model_name, round_even(avg(auc) * 1000, 0) / 1000 AS auc_mean,
           round_even(stddev_pop(auc) * 1000, 0) / 1000 AS auc_std, count(*)::INT AS folds
    FROM ({FOLD_ROC_AUC}) WHERE auc IS NOT NULL GROUP BY model_name
)
"""

MODEL_METRICS = f"""
WITH halfway AS (
    SELECT model_name,
           coalesce(2 * sum(churned * (score >= 0.5)::INT) / nullif(sum(churned + (score >= 0.5)::INT), 0), 0) AS f1_05
    FROM ({LABELLED_PROBABILITIES}) GROUP BY ALL
)
SELECT model_name, cases, auc, f1_05, f1 AS f1_best, threshold AS best_thr, precision_at_k
FROM ({_auc(LABELLED_PROBABILITIES, "model_name")}) JOIN halfway USING (model_name)
JOIN ({_best_threshold(LABELLED_PROBABILITIES)}) USING (model_name) JOIN ({_precision_at_k(LABELLED_PROBABILITIES)}) USING (model_name)
WHERE k_percent = 10
"""

PR_CURVE = f"""
WITH points AS ({_thresholds(LABELLED_SCORES)})
SELECT model_name, flagged, threshold, tp, p AS "precision", r AS recall FROM points
UNION ALL SELECT DISTINCT model_name, 0, NULL::DOUBLE, 0, 1, 0 FROM points
"""

ROC_CURVE = f"""
WITH points AS (SELECT model_name, flagged, threshold, tp, fp, positives, negatives FROM ({_thresholds(LABELLED_SCORES)})),
corners AS (
    SELECT * FROM points WINDOW along AS (PARTITION BY model_name ORDER BY flagged)
    QUALIFY (lag(tp) OVER along + lead(tp) OVER along = 2 * tp AND lag(fp) OVER along + lead(fp) OVER along = 2 * fp)
            IS NOT TRUE
    UNION ALL SELECT DISTINCT model_name, 0, NULL::DOUBLE, 0, 0, positives, negatives FROM points
)
SELECT model_name, flagged, threshold, tp, fp, tp / nullif(positives, 0) AS tpr, fp / nullif(negatives, 0) AS fpr
FROM corners
"""

AVERAGE_PRECISION = f"""
SELECT model_name, count(*) AS cases, avg(churned) AS prevalence,
       coalesce(avg(hit_rate) FILTER (churned = 1), 0) AS average_precision
FROM (SELECT *, avg(churned) OVER (PARTITION BY model_name ORDER BY score DESC) AS hit_rate FROM ({LABELLED_SCORES}))
GROUP BY ALL
"""

CUMULATIVE_GAINS = f"""
WITH stepped AS (
    SELECT *, avg(churned) OVER everyone AS overall,
           (row_number() OVER (everyone ORDER BY score DESC, customer_id) - 1) * 10 // count(*) OVER everyone AS tenth
    FROM ({LABELLED_SCORES}) WINDOW everyone AS (PARTITION BY model_name)
),
steps AS (
    SELECT model_name, tenth::INT + 1 AS step, count(*) AS cases, sum(churned)::BIGINT AS churners,
           min(score) AS lowest_score, avg(churned) / nullif(any_value(overall), 0) AS lift
    FROM stepped GROUP BY ALL
)
SELECT *, sum(churners) OVER (everyone ORDER BY step) / nullif(sum(churners) OVER everyone, 0) AS churners_reached
FROM steps WINDOW everyone AS (PARTITION BY model_name)
"""

RELIABILITY_CURVE = f"""
SELECT model_name, len(list_filter(range(1, 10), lambda edge: edge / 10 < score))::INT AS bin,
       count(*) AS cases, avg(score) AS mean_score, avg(churned) AS churn_share
FROM ({LABELLED_SCORES}) GROUP BY ALL
"""

CONFUSION_MATRICES = f"""
WITH best AS ({_best_threshold(LABELLED_SCORES)}),
thresholds AS (
    SELECT model_name, 'best_f1' AS threshold_kind, threshold FROM best
    UNION ALL SELECT model_name, 'default', 0.5 FROM best
)
SELECT model_name, threshold_kind, threshold,
       count(*) FILTER (score >= threshold AND churned = 1) AS tp,
       count(*) FILTER (score >= threshold AND churned = 0) AS fp,
       count(*) FILTER (score < threshold AND churned = 1) AS fn,
       count(*) FILTER (score < threshold AND churned = 0) AS tn
FROM ({LABELLED_SCORES}) JOIN thresholds USING (model_name) GROUP BY ALL
"""

CLASSIFICATION_REPORT = f"""
WITH calls AS (
    SELECT model_name, threshold_kind, unnest(['Active', 'Churned']) AS row_name, unnest([tn, tp]) AS hits,
           unnest([tn + fn, tp + fp]) AS named, unnest([tn + fp, tp + fn]) AS support
    FROM ({CONFUSION_MATRICES})
),
classes AS (
    SELECT *, coalesce(hits / nullif(named, 0), 0) AS p, coalesce(hits / nullif(support, 0), 0) AS r,
           coalesce(2 * p * r / nullif(p + r, 0), 0) AS f1
    FROM calls
)
SELECT model_name, threshold_kind, row_name, p AS "precision", r AS recall, f1, support FROM classes
UNION ALL
SELECT model_name, threshold_kind, 'accuracy', sum(hits) / sum(support), sum(hits) / sum(support),
       sum(hits) / sum(support), sum(support)::BIGINT
FROM classes GROUP BY ALL
UNION ALL
SELECT model_name, threshold_kind, 'macro avg', avg(p), avg(r), avg(f1), sum(support)::BIGINT
FROM classes GROUP BY ALL
UNION ALL
SELECT model_name, threshold_kind, 'weighted avg', sum(p * support) / sum(support), sum(r * support) / sum(support),
       sum(f1 * support) / sum(support), sum(support)::BIGINT
FROM classes GROUP BY ALL
"""
