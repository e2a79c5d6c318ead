"""Exact evaluation metrics for churn scores, computed for any number of models at once.

Input predictions have ``customer_id``, a finite ``score`` and a ``churned`` label of 0 or 1. ``by`` lists
non-null grouping columns, such as model and fold; each group is evaluated separately. Scores at or above
a threshold are predicted positive (flagged).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bround,
    col,
    count,
    count_if,
    lit,
    stddev_pop,
    struct,
    try_divide,
)

from ebbline.config import DECISION_THRESHOLD, TOP_PERCENT
from ebbline.functions.columns import explode_rows, alias_columns
from ebbline.functions.numeric import safe_divide, round_half_even
from ebbline.operators.ordering import running_totals, with_rank
from ebbline.operators.scores import risk_sort_keys
from ebbline.storage import materialize

# Report headings for the columns of evaluate_scores.
COMPARISON_HEADINGS = {
    "auc": "AUC",
    "f1_05": "F1@0.50",
    "f1_best": "BestF1",
    "best_thr": "BestThr",
    "precision_at_k": "Precision@10",
}
REPORT_DECIMALS = 3

_F1_EPSILON = 1e-9


def threshold_sweep(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute class counts using each distinct score as a ``threshold``.

    ``churners`` and ``actives`` count rows with exactly that score, ``tp`` and ``fp`` count rows at or
    above it, and ``tp_total`` and ``fp_total`` are the class totals.
    """
    counts_df = materialize(
        predictions.groupBy(*by, col("score").alias("threshold")).agg(*_class_counts())
    )
    return running_totals(
        counts_df,
        [-col("threshold")],
        {"tp": col("churners"), "fp": col("actives")},
        by,
    )


def roc_auc(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``cases``, ``churners`` and exact ``auc``. Ties count as half; AUC is null if a class is absent."""
    return (
        threshold_sweep(predictions, by)
        .groupBy(*by)
        .agg(
            _total_cases().alias("cases"),
            F.sum("churners").alias("churners"),
            _auc().alias("auc"),
        )
    )


def average_precision(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the step-wise area under the precision-recall curve and its no-skill baseline, ``prevalence``."""
    churners = F.sum("churners")
    return (
        threshold_sweep(predictions, by)
        .groupBy(*by)
        .agg(
            _total_cases().alias("cases"),
            (churners / _total_cases()).alias("prevalence"),
            safe_divide(F.sum(col("churners") * _precision()), churners).alias(
                "average_precision"
            ),
        )
    )


def precision_at_k(
    predictions: DataFrame,
    percents: Sequence[int] = (TOP_PERCENT,),
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute precision among the top ``k_percent`` of customers by score. Ties are broken by ascending id."""
    ranked_df = with_rank(
        predictions.select(*by, "customer_id", "score", "churned"), risk_sort_keys(), by
    )

    def build_top_k_counts(percent: int) -> dict:
        in_top_k = _is_in_top_percent(col("_rank"), col("_rank_total"), percent)
        return {
            "k_percent": percent,
            "contacted": count_if(in_top_k),
            "churners": count_if(in_top_k & (col("churned") == 1)),
        }

    counts_df = ranked_df.groupBy(*by).agg(
        explode_rows(map(build_top_k_counts, percents))
    )
    return counts_df.withColumn("precision_at_k", try_divide("churners", "contacted"))


def evaluate_scores(
    predictions: DataFrame,
    by: Sequence[str] = (),
    top_percent: int = TOP_PERCENT,
    threshold: float = DECISION_THRESHOLD,
) -> DataFrame:
    """Compute AUC, F1 at ``threshold``, best F1 and precision at k from a single ranking."""
    label = col("churned")
    projected_df = predictions.select(*by, "customer_id", "score", "churned")
    ranked_df = running_totals(
        projected_df, risk_sort_keys(), {"tp": label, "fp": 1 - label}, by
    )
    in_top_k = _is_in_top_percent(
        col("tp") + col("fp"), col("tp_total") + col("fp_total"), top_percent
    )
    sweep_df = ranked_df.groupBy(*by, col("score").alias("threshold")).agg(
        *_class_counts(),
        *[F.max(name).alias(name) for name in ("tp", "fp", "tp_total", "fp_total")],
        count_if(in_top_k).alias("contacted"),
        count_if(in_top_k & (label == 1)).alias("reached"),
    )
    confusion = _confusion_at(threshold)
    best = _best_f1_point()
    metrics = {
        "cases": _total_cases(),
        "auc": _auc(),
        "f1_05": f1_score(confusion["tp"], confusion["fp"], confusion["fn"]),
        "f1_best": best["f1"],
        "best_thr": best["threshold"],
        "precision_at_k": try_divide(F.sum("reached"), F.sum("contacted")),
    }
    return sweep_df.groupBy(*by).agg(*alias_columns(metrics))


def compare_models(metrics: DataFrame, model_col: str = "model_name") -> DataFrame:
    """Format the output of :func:`evaluate_scores` with report headings and rounded values."""
    columns = {
        heading: round_half_even(col(name), REPORT_DECIMALS)
        for name, heading in COMPARISON_HEADINGS.items()
    }
    return metrics.select(col(model_col).alias("Model"), *alias_columns(columns))


def confusion_matrices(
    predictions: DataFrame,
    by: Sequence[str] = (),
    threshold: float = DECISION_THRESHOLD,
) -> DataFrame:
    """Compute confusion matrices at ``threshold`` (``default``) and the lowest F1-optimal threshold (``best_f1``)."""
    best = _best_f1_point()
    return (
        threshold_sweep(predictions, by)
        .groupBy(*by)
        .agg(
            explode_rows(
                [
                    {
                        "threshold_kind": "default",
                        "threshold": float(threshold),
                        **_confusion_at(threshold),
                    },
                    {
                        "threshold_kind": "best_f1",
                        "threshold": best["threshold"],
                        **_confusion(best["tp"], best["fp"]),
                    },
                ]
            )
        )
    )


def classification_report(matrices: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return five rows per confusion matrix: one per class, accuracy, macro average and weighted average."""
    tp, fp, fn, tn = (col(name) for name in ("tp", "fp", "fn", "tn"))
    n_samples = tp + fp + fn + tn
    metrics = ("precision", "recall", "f1")

    def build_class_metrics(
        true_positives: Column, false_positives: Column, false_negatives: Column
    ) -> dict:
        return {
            "precision": safe_divide(true_positives, true_positives + false_positives),
            "recall": safe_divide(true_positives, true_positives + false_negatives),
            "f1": f1_score(true_positives, false_positives, false_negatives),
            "support": true_positives + false_negatives,
        }

    active = build_class_metrics(tn, fn, fp)
    churned = build_class_metrics(tp, fp, fn)

    def average_metrics(active_weight: Column, churned_weight: Column) -> dict:
        total = active_weight + churned_weight
        return {
            name: safe_divide(
                active[name] * active_weight + churned[name] * churned_weight, total
            )
            for name in metrics
        }

    rows = [
        {"row_name": "Active", **active},
        {"row_name": "Churned", **churned},
        {
            "row_name": "accuracy",
            **dict.fromkeys(metrics, safe_divide(tp + tn, n_samples)),
            "support": n_samples,
        },
        {
            "row_name": "macro avg",
            **average_metrics(lit(1), lit(1)),
            "support": n_samples,
        },
        {
            "row_name": "weighted avg",
            **average_metrics(active["support"], churned["support"]),
            "support": n_samples,
        },
    ]
    return matrices.select(*by, "threshold_kind", explode_rows(rows))


def threshold_metrics(
    predictions: DataFrame,
    by: Sequence[str] = (),
    threshold: float = DECISION_THRESHOLD,
) -> DataFrame:
    """Compute confusion counts and F1 at one threshold, plus mean score and churn rate. Supports streaming."""
    flagged = col("score") >= threshold
    churned = col("churned") == 1
    confusion = {
        "tp": count_if(flagged & churned),
        "fp": count_if(flagged & ~churned),
        "fn": count_if(~flagged & churned),
        "tn": count_if(~flagged & ~churned),
    }
    return predictions.groupBy(*by).agg(
        *alias_columns(confusion),
        f1_score(confusion["tp"], confusion["fp"], confusion["fn"]).alias("f1_05"),
        avg("score").alias("mean_score"),
        avg("churned").alias("churn_share"),
    )


def leaderboard(
    fold_aucs: DataFrame, model_col: str = "model_name", tie_break: Column | None = None
) -> DataFrame:
    """Rank models by mean ``auc`` across folds and mark the best as ``selected``.

    Means are rounded before comparison so that noise does not determine the ranking. Ties are broken by
    ``tie_break`` if given, otherwise by model name.
    """

    def round_metric(value: Column) -> Column:
        return bround(F.round(value, 12), REPORT_DECIMALS)

    summary = (
        fold_aucs.dropna(subset="auc")
        .groupBy(model_col)
        .agg(
            round_metric(avg("auc")).alias("auc_mean"),
            round_metric(stddev_pop("auc")).alias("auc_std"),
            count("*").cast("int").alias("folds"),
        )
    )
    ranked_df = with_rank(
        materialize(summary),
        [-col("auc_mean"), col(model_col) if tie_break is None else tie_break],
    )
    rank = col("_rank").cast("int")
    return ranked_df.select(
        *summary.columns, rank.alias("place"), (rank == 1).alias("selected")
    )


def f1_score(tp: Column, fp: Column, fn: Column) -> Column:
    """Return the harmonic mean of precision and recall, or 0 where it is undefined."""
    return safe_divide(2 * tp, 2 * tp + fp + fn)


def _is_in_top_percent(rank: Column, group_size: Column, percent: int) -> Column:
    return (rank == 1) | (rank * 100 <= group_size * percent)


def _class_counts() -> list[Column]:
    return [
        count_if(col("churned") == 1).alias("churners"),
        count_if(col("churned") == 0).alias("actives"),
    ]


def _total_cases() -> Column:
    return F.sum(col("churners") + col("actives"))


def _precision() -> Column:
    return col("tp") / (col("tp") + col("fp"))


def _auc() -> Column:
    concordant_pairs = F.sum(col("actives") * (col("tp") - col("churners") / 2))
    return try_divide(
        concordant_pairs, F.sum("churners").cast("double") * F.sum("actives")
    )


def _best_f1_point() -> Column:
    precision = _precision()
    recall = safe_divide(col("tp"), col("tp_total"))
    f1 = 2 * precision * recall / (precision + recall + _F1_EPSILON)
    return F.max(
        struct(
            f1.alias("f1"),
            (-col("threshold")).alias("lowest_first"),
            "threshold",
            "tp",
            "fp",
        )
    )


def _confusion_at(threshold: float) -> dict[str, Column]:
    flagged = (col("threshold") >= threshold).cast("long")
    return _confusion(F.sum(flagged * col("churners")), F.sum(flagged * col("actives")))


def _confusion(tp: Column, fp: Column) -> dict[str, Column]:
    return {
        "tp": tp,
        "fp": fp,
        "fn": F.sum("churners") - tp,
        "tn": F.sum("actives") - fp,
    }
