"""Save and load self-contained models, each with a manifest of its training metadata.

A model directory holds ``manifest.json`` and two subdirectories that saves alternate between. The manifest points to
the current one and is written last, so a failed save leaves the previous model active and old models never accumulate.
"""

from __future__ import annotations

import dataclasses
import itertools
import json
import platform
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from typing import Any, NamedTuple

import numpy
import pyarrow
from pyspark.ml import Model, PipelineModel
from pyspark.sql import DataFrame, SparkSession

import ebbline
from ebbline.config import ChurnConfig
from ebbline.errors import InvalidInputError
from ebbline.models.base import AveragedModel, ChurnModel, ConstantModel
from ebbline.models.calibration import (
    UNCALIBRATED,
    CalibratedModel,
    IsotonicCurve,
    IsotonicTable,
    SigmoidCurve,
)
from ebbline.models.logistic import LogisticModel, Term
from ebbline.models.mllib import BoostedModel, ForestModel, Grove, MllibModel
from ebbline.models.trees import TreeEnsemble
from ebbline.storage import join_path, exists, read_text, write_text

MANIFEST_FILE = "manifest.json"

_SLOTS = ("model-a", "model-b")
_COMPONENT_CLASSES = {
    component_class.__name__: component_class
    for component_class in (
        AveragedModel,
        BoostedModel,
        CalibratedModel,
        ConstantModel,
        ForestModel,
        IsotonicCurve,
        IsotonicTable,
        LogisticModel,
        MllibModel,
        SigmoidCurve,
        Term,
        TreeEnsemble,
    )
}


@dataclass(frozen=True)
class Manifest:
    """Metadata for a saved model: required features, training settings, creation time and library versions."""

    train_features: list[str]
    model_name: str
    model_class: str
    model_version: str
    calibration_used: str
    created_at_utc: str
    reference_date: str | None
    random_state: int
    churn_days: int
    versions: dict[str, str]
    model_folder: str


class SavedModel(NamedTuple):
    """A loaded model and its manifest."""

    model: ChurnModel
    manifest: Manifest


def save_model(
    spark: SparkSession,
    model: ChurnModel,
    folder: str,
    name: str,
    calibration: str = UNCALIBRATED,
    reference_time: datetime | None = None,
    config: ChurnConfig = ChurnConfig(),
) -> Manifest:
    """Save ``model`` as the current model in ``folder``. ``reference_time`` is the training data's reference time."""
    previous_manifest = _read_manifest(spark, folder)
    manifest = Manifest(
        train_features=list(model.features),
        model_name=name,
        model_class=_describe_class(model),
        model_version=config.model_version,
        calibration_used=calibration,
        created_at_utc=datetime.now(timezone.utc).isoformat(),
        reference_date=reference_time.isoformat() if reference_time else None,
        random_state=config.seed,
        churn_days=config.churn_days,
        versions={
            "ebbline": ebbline.__version__,
            "spark": spark.version,
            "python": platform.python_version(),
            "numpy": numpy.__version__,
            "pyarrow": pyarrow.__version__,
        },
        model_folder=_SLOTS[
            previous_manifest is not None
            and previous_manifest.model_folder == _SLOTS[0]
        ],
    )
    model_dir = join_path(folder, manifest.model_folder)
    write_text(
        spark,
        join_path(model_dir, "model.json"),
        json.dumps(_encode(model, model_dir, itertools.count())),
    )
    write_text(
        spark,
        join_path(folder, MANIFEST_FILE),
        json.dumps(dataclasses.asdict(manifest), indent=2) + "\n",
    )
    return manifest


def load_model(spark: SparkSession, folder: str) -> SavedModel:
    """Load the current model from ``folder``. Scoring fails if the input lacks a feature listed in the manifest."""
    manifest = _read_manifest(spark, folder)
    if manifest is None:
        raise InvalidInputError(f"there is no saved model in {folder}")
    model_dir = join_path(folder, manifest.model_folder)
    return SavedModel(
        _decode(
            json.loads(read_text(spark, join_path(model_dir, "model.json"))),
            spark,
            model_dir,
        ),
        manifest,
    )


def _read_manifest(spark: SparkSession, folder: str) -> Manifest | None:
    path = join_path(folder, MANIFEST_FILE)
    return (
        Manifest(**json.loads(read_text(spark, path))) if exists(spark, path) else None
    )


def _encode(value: Any, model_dir: str, part_ids: Iterator[int]) -> Any:
    """Encode a model as JSON values. MLlib models and DataFrames are saved to ``model_dir`` and referenced by name."""
    if isinstance(value, (Model, DataFrame)):
        name = f"part-{next(part_ids)}"
        if isinstance(value, DataFrame):
            value.write.parquet(join_path(model_dir, name), mode="overwrite")
            return {"table": name}
        PipelineModel([value]).write().overwrite().save(join_path(model_dir, name))
        return {"mllib": name}
    if isinstance(value, Grove):
        name = f"part-{next(part_ids)}"
        value.fitted.write().overwrite().save(join_path(model_dir, name))
        return {"grove": name, "features": value.features, "size": value.size}
    if type(value) in _COMPONENT_CLASSES.values():
        field_names = [field.name for field in dataclasses.fields(value)]
        fields = {
            name: _encode(getattr(value, name), model_dir, part_ids)
            for name in field_names
        }
        return {"kind": type(value).__name__, "fields": fields}
    return (
        [_encode(item, model_dir, part_ids) for item in value]
        if isinstance(value, tuple)
        else value
    )


def _decode(value: Any, spark: SparkSession, model_dir: str) -> Any:
    if isinstance(value, list):
        return tuple(_decode(item, spark, model_dir) for item in value)
    if not isinstance(value, dict):
        return value
    if "table" in value:
        return spark.read.parquet(join_path(model_dir, value["table"]))
    if "grove" in value:
        return Grove(
            tuple(value["features"]),
            join_path(model_dir, value["grove"]),
            value["size"],
        )
    if "mllib" in value:
        return PipelineModel.load(join_path(model_dir, value["mllib"])).stages[0]
    return _COMPONENT_CLASSES[value["kind"]](
        **{
            name: _decode(item, spark, model_dir)
            for name, item in value["fields"].items()
        }
    )


def _describe_class(model: ChurnModel) -> str:
    if isinstance(model, AveragedModel):
        return (
            f"AveragedModel({len(model.members)} x {_describe_class(model.members[0])})"
        )
    if isinstance(model, CalibratedModel):
        return f"CalibratedModel({_describe_class(model.base)})"
    if isinstance(model, Grove):
        return "RandomForestClassificationModel"
    return type(model.fitted if isinstance(model, MllibModel) else model).__name__
