"""Configuration shared by the jobs."""

from __future__ import annotations

from dataclasses import dataclass

from ebbline.errors import InvalidInputError

SEED = 42
CHURN_DAYS = 90
FREQUENCY_THRESHOLD = 5
TEST_FRACTION = 0.25
FOLDS = 5
PERMUTATION_REPEATS = 5
DECISION_THRESHOLD = 0.5
TOP_PERCENT = 10
MODEL_VERSION = "v1"


@dataclass(frozen=True)
class ChurnConfig:
    """Configuration for churn labelling, the train/test split and model selection.

    Attributes:
        seed: Random seed for splits, folds and feature permutations.
        churn_days: Number of days without a purchase that counts as churn.
        frequency_threshold: An inactive customer with fewer order lines than this is considered already lapsed.
        test_share: Fraction of customers held out from model selection.
        folds: Number of folds for cross-validation and calibration.
        permutation_repeats: Number of shuffles per feature when computing permutation importance.
        model_version: Version label attached to scores and the saved model.
    """

    seed: int = SEED
    churn_days: int = CHURN_DAYS
    frequency_threshold: int = FREQUENCY_THRESHOLD
    test_share: float = TEST_FRACTION
    folds: int = FOLDS
    permutation_repeats: int = PERMUTATION_REPEATS
    model_version: str = MODEL_VERSION

    def __post_init__(self) -> None:
        if self.churn_days < 1:
            raise InvalidInputError("churn_days must be at least 1")
        if not 0 < self.test_share < 1:
            raise InvalidInputError("test_share must lie between 0 and 1")
        if self.folds < 2:
            raise InvalidInputError("folds must be at least 2")
        if self.permutation_repeats < 1:
            raise InvalidInputError("permutation_repeats must be at least 1")
