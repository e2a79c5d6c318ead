"""Fail-fast input validation, and a data quality report to run before training or export."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, count_distinct, count_if, lit

from ebbline.errors import EmptyInputError, InvalidInputError
from ebbline.functions.columns import explode_rows, alias_columns, quoted
from ebbline.functions.numeric import is_missing
from ebbline.session import create_local_dataframe

RESERVED_NAMES = ("customer_id", "churned", "split", "fold", "intercept")


def require_columns(
    df: DataFrame, required_cols: Iterable[str], description: str
) -> None:
    """Raise if ``df`` is missing a required column. ``description`` identifies the table in the error message."""
    existing_cols = set(df.columns)
    missing_cols = [name for name in required_cols if name not in existing_cols]
    if missing_cols:
        raise InvalidInputError(
            f"missing columns in {description}: {', '.join(missing_cols)}"
        )


def require_features(df: DataFrame, features: Sequence[str]) -> None:
    """Raise if ``df`` is missing the label or a feature column, or if a feature uses a reserved name."""
    require_columns(df, ["churned", *features], "the training rows")
    conflicts = [name for name in features if name.lower() in RESERVED_NAMES]
    if conflicts:
        raise InvalidInputError(
            f"rename these features, whose names training uses itself: {', '.join(conflicts)}"
        )


def require_rows(df: DataFrame, description: str) -> DataFrame:
    """Return ``df``, or raise if it is empty. Stops reading at the first row."""
    if df.isEmpty():
        raise EmptyInputError(f"there are no {description}")
    return df


def count_unique_customers(
    df: DataFrame, description: str, *aggregates: Column
) -> list[int]:
    """Return the row count and any extra aggregates. Raises on empty input or a null or duplicate ``customer_id``."""
    require_columns(df, ["customer_id"], description)
    id_count, row_count, *extra_values = df.agg(
        count_distinct("customer_id"), F.count("*"), *aggregates
    ).first()
    if row_count == 0:
        raise EmptyInputError(f"there are no {description}")
    if row_count != id_count:
        raise InvalidInputError(
            f"{row_count - id_count} of the {description} have a null or repeated customer_id"
        )
    return [row_count, *extra_values]


def unmatched_customers(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return one row counting the distinct customers in just one input, as ``only_left`` and ``only_right``."""
    tagged_ids = left.select("customer_id", lit(1).alias("side")).union(
        right.select("customer_id", lit(2))
    )
    side_masks = tagged_ids.groupBy("customer_id").agg(bit_or("side").alias("sides"))
    return side_masks.agg(
        count_if(col("sides") == 1).alias("only_left"),
        count_if(col("sides") == 2).alias("only_right"),
    )


def validate_inputs(
    transactions: DataFrame,
    history: DataFrame,
    inputs: DataFrame,
    outputs: DataFrame,
    features: Sequence[str],
    strict: bool = False,
) -> DataFrame:
    """Run data quality checks and return one row per check with ``check_name``, ``violations`` and ``passed``.

    Args:
        transactions: Cleaned order lines.
        history: Records for the customers who should have been scored.
        inputs: A feature table with ``customer_id``, ``features`` and ``churned``.
        outputs: Model outputs with ``customer_id``.
        features: The feature columns that ``inputs`` should have.
        strict: Raise an error listing the failed checks instead of returning them.
    """
    coverage = {
        "unscored_customers": col("only_left"),
        "unknown_customers": col("only_right"),
    }
    check_dfs = [
        _to_check_results(
            inputs.sparkSession.range(1),
            {"no_transactions": lit(transactions.isEmpty())},
        ),
        _feature_table_checks(inputs, features),
        _to_check_results(unmatched_customers(history, outputs), coverage),
    ]
    checks = reduce(DataFrame.union, check_dfs).withColumn(
        "passed", col("violations") == 0
    )
    if not strict:
        return checks
    results = checks.collect()
    failed = [
        f"{check.check_name} ({check.violations})"
        for check in results
        if not check.passed
    ]
    if failed:
        raise InvalidInputError(f"failed checks: {', '.join(failed)}")
    return create_local_dataframe(checks.sparkSession, results, checks.schema)


def _feature_table_checks(inputs: DataFrame, features: Sequence[str]) -> DataFrame:
    """Run the feature table checks. A missing column is counted only once, under ``missing_columns``."""
    existing_cols = set(inputs.columns)
    zero = lit(0)
    row_count = F.count("*")
    missing_counts = [
        count_if(is_missing(col(quoted(name))))
        for name in features
        if name in existing_cols
    ]
    violations = {
        "no_inputs": row_count == 0,
        "missing_columns": lit(
            len({"customer_id", *features, "churned"} - existing_cols)
        ),
        "repeated_ids": (
            row_count - count_distinct("customer_id")
            if "customer_id" in existing_cols
            else zero
        ),
        "bad_labels": (
            row_count - count_if(col("churned").isin(0, 1))
            if "churned" in existing_cols
            else zero
        ),
        "missing_features": sum(missing_counts, zero),
    }
    return _to_check_results(
        inputs.agg(*alias_columns(violations)), {name: col(name) for name in violations}
    )


def _to_check_results(
    summary_df: DataFrame, violations: Mapping[str, Column]
) -> DataFrame:
    return summary_df.select(
        explode_rows(
            {"check_name": name, "violations": count.cast("long")}
            for name, count in violations.items()
        )
    )
