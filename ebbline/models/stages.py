"""Preprocessing stages for custom ML pipelines."""

from __future__ import annotations

from pyspark.ml import Pipeline, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import log1p, signum, transform

from ebbline.models.mllib import FEATURE_VECTOR


class SignedLog(
    Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable
):
    """Applies ``sign(x) * ln(1 + |x|)`` to each vector element to compress long positive and negative tails."""

    def __init__(
        self, inputCol: str = FEATURE_VECTOR, outputCol: str = "logged"
    ) -> None:
        super().__init__()
        self._set(inputCol=inputCol, outputCol=outputCol)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        log_values = transform(
            vector_to_array(self.getInputCol()), lambda x: signum(x) * log1p(F.abs(x))
        )
        return dataset.withColumn(self.getOutputCol(), array_to_vector(log_values))


def log_scaled_logistic() -> Pipeline:
    """Build a pipeline of signed log transform, standardization and unregularized logistic regression."""
    scaler = StandardScaler(inputCol="logged", outputCol="scaled", withMean=True)
    return Pipeline(
        stages=[
            SignedLog(outputCol="logged"),
            scaler,
            LogisticRegression(featuresCol="scaled"),
        ]
    )
