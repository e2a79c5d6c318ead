"""Measure feature drift between a model's training data and current customers."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, log, try_divide, when

from ebbline.functions.columns import explode_rows, quoted
from ebbline.functions.numeric import bin_index
from ebbline.operators.quantiles import exact_quantiles

# Conventional population stability index (PSI) threshold above which drift is significant.
DRIFT_LIMIT = 0.25

_DECILES = [Fraction(step, 10) for step in range(1, 10)]
_PSEUDO_COUNT = 0.5


def feature_drift(
    baseline: DataFrame, current: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Compute each feature's baseline and current means, PSI (``stability_index``) and ``drifted`` flag.

    Values are binned by the baseline's exact deciles. A pseudocount of 0.5 per bin keeps the PSI finite
    when a bin is empty in one dataset. Returns no rows if the baseline is empty.
    """
    deciles = exact_quantiles(baseline, features, _DECILES)
    unpivot = explode_rows(
        {
            "feature": name,
            "bin": bin_index(name, deciles[name]),
            "value": col(quoted(name)).cast("double"),
        }
        for name in features
    )
    filters = {"baseline": col("is_baseline"), "current": ~col("is_baseline")}
    long_df = baseline.select(lit(True).alias("is_baseline"), unpivot).union(
        current.select(lit(False), unpivot)
    )
    bins = (
        long_df.dropna()
        .groupBy("feature", "bin")
        .agg(
            *[
                count_if(condition).alias(f"{side}_rows")
                for side, condition in filters.items()
            ],
            *[
                F.sum(when(condition, col("value"))).alias(f"{side}_sum")
                for side, condition in filters.items()
            ],
        )
    )

    smoothed = {side: col(f"{side}_rows") + _PSEUDO_COUNT for side in filters}
    shares = bins.withColumns(
        {
            side: n / F.sum(n).over(Window.partitionBy("feature"))
            for side, n in smoothed.items()
        }
    )
    psi = F.sum(
        (col("current") - col("baseline")) * log(col("current") / col("baseline"))
    )
    means = [
        try_divide(F.sum(f"{side}_sum"), F.sum(f"{side}_rows")).alias(f"{side}_mean")
        for side in filters
    ]
    drift_df = (
        shares.groupBy("feature")
        .agg(*means, psi.alias("stability_index"))
        .dropna(subset="baseline_mean")
    )
    return drift_df.withColumn("drifted", col("stability_index") > DRIFT_LIMIT)
