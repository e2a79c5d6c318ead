"""Feature importance: Shapley values for tree models, permutation importance for all others."""

from __future__ import annotations

import logging
import math
import statistics
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    avg,
    coalesce,
    col,
    count_if,
    desc,
    first,
    inline,
    lead,
    lit,
    pmod,
    posexplode,
    sort_array,
    transform,
    when,
)

from ebbline.config import DECISION_THRESHOLD, PERMUTATION_REPEATS, SEED
from ebbline.functions.columns import array_literal, explode_range, quoted
from ebbline.functions.numeric import sigmoid
from ebbline.models.base import ChurnModel, feature_array
from ebbline.models.trees import NotTreesError, TreeEnsemble, unwrap_pipeline
from ebbline.operators.sampling import shuffle_key
from ebbline.operators.validation import require_columns
from ebbline.session import get_shuffle_partitions, create_local_dataframe

log = logging.getLogger(__name__)

_SHUFFLE_GROUP_ROWS = 2_000
_UNSHUFFLED = -1


def feature_importance(
    model: ChurnModel,
    df: DataFrame,
    repeats: int = PERMUTATION_REPEATS,
    seed: int = SEED,
) -> DataFrame:
    """Compute feature importance on labelled rows, highest first. The ``method`` column names the technique used."""
    try:
        final_stage, input_df = unwrap_pipeline(model, df)
        trees = (
            final_stage
            if isinstance(final_stage, TreeEnsemble)
            else TreeEnsemble.from_model(df.sparkSession, final_stage)
        )
    except NotTreesError as exc:
        log.info("Explaining by permutation, because %s", exc)
        method, importance_df = "permutation", permutation_importance(
            model, df, repeats=repeats, seed=seed
        )
    else:
        method = "shapley"
        importance_df = shapley_importance(trees, input_df).withColumn(
            "importance_std", lit(None).cast("double")
        )
    return sort_by_importance(importance_df).select(
        "feature", lit(method).alias("method"), "importance", "importance_std"
    )


def sort_by_importance(importance_df: DataFrame) -> DataFrame:
    """Sort by descending importance, breaking ties by feature name."""
    return importance_df.orderBy(desc("importance"), "feature")


def customer_shapley_values(
    trees: TreeEnsemble, df: DataFrame, keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one row per customer and feature with its value, contribution, base value and ``keep_cols``."""
    shap_df = trees.shapley_values(
        df.select("customer_id", *keep_cols, *map(quoted, trees.features))
    )
    entries = arrays_zip(
        array_literal(trees.features, "string").alias("feature"),
        feature_array(trees.features).alias("feature_value"),
        col("contributions").alias("contribution"),
    )
    return shap_df.select(
        "customer_id",
        inline(entries),
        lit(trees.base_value).alias("base_value"),
        *keep_cols,
    )


def risk_reasons(trees: TreeEnsemble, df: DataFrame, top_k: int = 3) -> DataFrame:
    """Return up to ``top_k`` features that most increase each customer's ``score``, with their rank in ``place``."""
    shap_df = trees.shapley_values(
        df.select("customer_id", *map(quoted, trees.features))
    )
    margin = aggregate("contributions", lit(trees.base_value), lambda acc, x: acc + x)
    entries = arrays_zip(
        transform("contributions", lambda x: -x).alias("negated"),
        array_literal(trees.features, "string").alias("feature"),
        feature_array(trees.features).alias("feature_value"),
    )
    top_reasons = posexplode(F.slice(sort_array(entries), 1, top_k)).alias(
        "position", "reason"
    )
    return (
        shap_df.select("customer_id", sigmoid(margin).alias("score"), top_reasons)
        .select(
            "customer_id",
            "score",
            (col("position") + 1).alias("place"),
            "reason.feature",
            "reason.feature_value",
            (-col("reason.negated")).alias("contribution"),
        )
        .filter(col("contribution") > 0)
    )


def shapley_importance(trees: TreeEnsemble, df: DataFrame) -> DataFrame:
    """Return each feature's mean absolute Shapley value and rank (``place``). Empty input gives an empty result."""
    shap_df = trees.shapley_values(df.select(*map(quoted, trees.features)))
    means = shap_df.agg(
        *[avg(F.abs(col("contributions")[i])) for i in range(len(trees.features))]
    ).first()
    ranked = sorted(
        (-mean, name) for name, mean in zip(trees.features, means) if mean is not None
    )
    rows = [
        (name, abs(neg_mean), rank)
        for rank, (neg_mean, name) in enumerate(ranked, start=1)
    ]
    return create_local_dataframe(
        df.sparkSession, rows, "feature string, importance double, place int"
    )


def permutation_importance(
    model: ChurnModel,
    df: DataFrame,
    features: Sequence[str] | None = None,
    repeats: int = PERMUTATION_REPEATS,
    seed: int = SEED,
) -> DataFrame:
    """Return the mean and standard deviation of the accuracy drop when each feature is permuted across customers.

    All features and repeats are scored in one pass. ``features`` defaults to the model's features.
    """
    features = features or model.features
    require_columns(df, [*model.features, *features], "the rows to explain")
    schema = "feature string, baseline_accuracy double, importance double, importance_std double"
    num_rows = df.count()
    if num_rows == 0:
        return create_local_dataframe(df.sparkSession, [], schema)

    permuted_df = _build_permuted_rows(
        df,
        features,
        model.features,
        math.ceil(num_rows / _SHUFFLE_GROUP_ROWS),
        repeats,
        seed,
    )
    is_correct = (col("_score") >= DECISION_THRESHOLD) == (col("churned") == 1)
    counts_df = (
        model.score(permuted_df, "_score")
        .groupBy("_shuffled", "_repeat")
        .agg(count_if(is_correct))
    )
    correct_counts = {
        (feature_index, repeat): count
        for feature_index, repeat, count in counts_df.collect()
    }

    baseline_correct = correct_counts[_UNSHUFFLED, 0]
    rows = []
    for index, name in enumerate(features):
        drops = [
            (baseline_correct - correct_counts[index, repeat]) / num_rows
            for repeat in range(repeats)
        ]
        rows.append(
            (
                name,
                baseline_correct / num_rows,
                statistics.fmean(drops),
                statistics.pstdev(drops),
            )
        )
    return create_local_dataframe(df.sparkSession, rows, schema)


def _build_permuted_rows(
    df: DataFrame,
    permuted_cols: Sequence[str],
    required_cols: Sequence[str],
    num_groups: int,
    repeats: int,
    seed: int,
) -> DataFrame:
    """Return the baseline rows plus one copy per ``_repeat`` and ``_shuffled`` feature, with that feature permuted.

    Each repeat assigns customers to random groups, orders each group randomly, and cyclically shifts the
    values by one row. This gives a true permutation with a uniformly sampled source row, and it avoids a
    global sort.
    """
    input_cols = list(dict.fromkeys([*permuted_cols, *required_cols]))
    repeat = col("_repeat")
    projected_df = df.select(
        "customer_id", "churned", feature_array(input_cols).alias("own")
    )
    partitioned_df = (
        projected_df.withColumn("_repeat", explode_range(0, repeats - 1)).withColumn(
            "group", pmod(shuffle_key(seed, "group", repeat), lit(num_groups))
        )
        # Set the partition count explicitly, or Spark would size partitions before the per-feature explode.
        .repartition(get_shuffle_partitions(df.sparkSession), repeat, "group")
    )
    window = Window.partitionBy(repeat, "group").orderBy(
        shuffle_key(seed, "seat", repeat), "customer_id"
    )
    shifted_df = partitioned_df.withColumn(
        "borrowed", coalesce(lead("own").over(window), first("own").over(window))
    )

    start_index = when(repeat == 0, _UNSHUFFLED).otherwise(0)
    exprs = [
        f"if(_shuffled = {i}, borrowed[{i}], own[{i}]) AS {quoted(name)}"
        for i, name in enumerate(input_cols)
    ]
    exploded_df = shifted_df.withColumn(
        "_shuffled", explode_range(start_index, len(permuted_cols) - 1)
    )
    return exploded_df.selectExpr("churned", "_repeat", "_shuffled", *exprs)
