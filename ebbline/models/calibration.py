"""Calibrate any learner so that its scores can be interpreted as churn probabilities.

For each fold's model, a calibration curve is fitted to its out-of-fold margins and labels. The calibrated
score is the mean over all (model, curve) pairs.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple, get_args

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    explode,
    floor,
    sort_array,
    struct,
)

from ebbline.config import FOLDS, SEED
from ebbline.errors import InvalidInputError
from ebbline.functions.columns import array_literal, explode_range
from ebbline.functions.numeric import sigmoid
from ebbline.models.base import AveragedModel, ChurnModel, Learner, single_class_model
from ebbline.models.folds import FoldFits, Folds, fit_folds
from ebbline.models.isotonic import isotonic_blocks
from ebbline.models.platt import sigmoid_curves
from ebbline.operators.joins import GroupStats
from ebbline.operators.search import count_below, interpolate, interpolate_per_row
from ebbline.storage import materialize

Method = Literal["isotonic", "sigmoid"]
UNCALIBRATED = "none"

# Curves with more blocks than this are stored as DataFrames instead of literals. Both forms give the same scores.
MAX_LITERAL_BLOCKS = 100_000
BLOCKS_PER_RANGE = 256


@dataclass(frozen=True)
class IsotonicCurve:
    """A non-decreasing curve: linear between its knots and constant beyond them."""

    knots: tuple[float, ...]
    values: tuple[float, ...]

    def apply(self, df: DataFrame, margin_col: str) -> DataFrame:
        """Replace the margins in ``margin_col`` with calibrated probabilities."""
        return interpolate(df, margin_col, self.knots, self.values)


@dataclass(frozen=True)
class IsotonicTable:
    """A DataFrame-backed :class:`IsotonicCurve` of any size: one row of knots per margin range between ``cuts``."""

    ranges: DataFrame
    cuts: tuple[float, ...]
    max_knots: int

    @classmethod
    def of(cls, blocks_df: DataFrame) -> IsotonicTable:
        """Split one curve's blocks into ranges. The first block of a range is also the last of the previous one."""
        index = col("block_no") - 1
        range_id = floor(index / BLOCKS_PER_RANGE)
        is_boundary = (index > 0) & (index % BLOCKS_PER_RANGE == 0)
        exploded_df = blocks_df.withColumn(
            "_range", explode_range(range_id - is_boundary.cast("int"), range_id)
        )
        points_df = exploded_df.select(
            "_range", explode(array("x_min", "x_max")).alias("x"), "calibrated"
        )
        curve = sort_array(collect_set(struct("x", "calibrated")))
        ranges_df = points_df.groupBy("_range").agg(
            curve["x"].alias("_knots"), curve["calibrated"].alias("_heights")
        )
        cuts = sorted(
            block.x_min
            for block in blocks_df.filter(is_boundary).select("x_min").collect()
        )
        return cls(materialize(ranges_df), tuple(cuts), 2 * BLOCKS_PER_RANGE + 2)

    def apply(self, df: DataFrame, margin_col: str) -> DataFrame:
        """Replace the margins in ``margin_col`` with calibrated probabilities, using a salted join on range ID."""
        with_cuts_df = df.withColumn("_cuts", array_literal(self.cuts, "double"))
        binned_df = count_below(
            with_cuts_df, "_range", "_cuts", margin_col, len(self.cuts)
        ).drop("_cuts")
        joined_df = GroupStats(self.ranges, ("_range",), is_small=False).attach_to(
            binned_df
        )
        return interpolate_per_row(joined_df.drop("_range"), margin_col, self.max_knots)


@dataclass(frozen=True)
class SigmoidCurve:
    """The Platt scaling curve ``sigmoid(slope * (x - center) + offset)``."""

    center: float
    slope: float
    offset: float

    def apply(self, df: DataFrame, margin_col: str) -> DataFrame:
        """Replace the margins in ``margin_col`` with calibrated probabilities."""
        return df.withColumn(
            margin_col,
            sigmoid(self.slope * (col(margin_col) - self.center) + self.offset),
        )


@dataclass(frozen=True)
class CalibratedModel(ChurnModel):
    """A model whose margin is passed through a calibration curve."""

    features: tuple[str, ...]
    base: ChurnModel
    curve: IsotonicCurve | IsotonicTable | SigmoidCurve

    def _score(self, df: DataFrame, output: str) -> DataFrame:
        return self.curve.apply(self.base.margin(df, output), output)


class CalibrationResult(NamedTuple):
    """A calibrated model and the method actually used: isotonic, sigmoid or none."""

    model: ChurnModel
    method: str


def calibrate(
    learner: Learner,
    train_df: DataFrame,
    features: Sequence[str],
    method: Method = "isotonic",
    num_folds: int = FOLDS,
    seed: int = SEED,
) -> CalibrationResult:
    """Fit and calibrate ``learner``. Single-class data yields a constant model with method "none"."""
    folds = Folds.deal(train_df, features, num_folds, seed)
    if min(folds.classes) == 0:
        return CalibrationResult(
            single_class_model(folds.classes, features), UNCALIBRATED
        )
    return calibrate_fold_fits(fit_folds([learner], folds)[0], method)


def calibrate_fold_fits(
    fits: FoldFits, method: Method = "isotonic"
) -> CalibrationResult:
    """Calibrate models that have already been fitted per fold.

    Isotonic calibration needs both classes in every fold. Falls back to sigmoid if a class has too few rows.
    """
    if method not in get_args(Method):
        raise InvalidInputError(
            f"method must be one of {get_args(Method)}, not {method!r}"
        )
    folds = fits.folds
    if min(folds.classes) == 0:
        return CalibrationResult(
            single_class_model(folds.classes, folds.features), UNCALIBRATED
        )
    if method == "isotonic" and min(folds.classes) >= folds.count:
        curves = _fit_isotonic_curves(fits.held_out, folds)
    else:
        rows = sigmoid_curves(fits.held_out, ["fold"]).collect()
        method, curves = "sigmoid", {
            row.fold: SigmoidCurve(row.center, row.slope, row.offset) for row in rows
        }
    members = tuple(
        CalibratedModel(folds.features, fits.models[fold], curves[fold])
        for fold in range(folds.count)
    )
    return CalibrationResult(
        AveragedModel(folds.features, members, (1,) * len(members)), method
    )


def _fit_isotonic_curves(
    held_out_df: DataFrame, folds: Folds
) -> dict[int, IsotonicCurve | IsotonicTable]:
    blocks_df = isotonic_blocks(held_out_df, ["fold"], folds.classes.total)
    blocks = blocks_df.take(MAX_LITERAL_BLOCKS + 1)
    if len(blocks) > MAX_LITERAL_BLOCKS:
        blocks_df = materialize(blocks_df)
        return {
            fold: IsotonicTable.of(blocks_df.filter(col("fold") == fold))
            for fold in range(folds.count)
        }
    points_by_fold: dict[int, dict[float, float]] = {}
    for block in sorted(blocks, key=lambda block: block.block_no):
        points_by_fold.setdefault(block.fold, {}).update(
            {block.x_min: block.calibrated, block.x_max: block.calibrated}
        )
    return {
        fold: IsotonicCurve(tuple(curve), tuple(curve.values()))
        for fold, curve in points_by_fold.items()
    }
