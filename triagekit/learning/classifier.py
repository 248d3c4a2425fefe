"""A linear classifier over hashed terms. Model size is independent of the size of the training set."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import ProbabilisticClassifier
from pyspark.ml.feature import HashingTF, IndexToString
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, lit, map_from_arrays

NUM_FEATURES = 2**14


def with_features(df: DataFrame, num_features: int = NUM_FEATURES) -> DataFrame:
    """Replace the ``terms`` array with a binary ``features`` vector using feature hashing."""
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=num_features, binary=True
    )
    return hashing_tf.transform(df).drop("terms")


@dataclass(frozen=True)
class TermClassifier:
    """Predicts a label from ``features``. Persisted as a standard MLlib pipeline."""

    pipeline: PipelineModel

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        label_col: str,
        labels: Sequence[str],
        estimator: ProbabilisticClassifier,
    ) -> TermClassifier:
        """Fit on the examples whose ``label_col`` is in ``labels``, using the ``weight`` column if present.

        One placeholder example with no terms is added per label, so rare or absent classes keep a nonzero probability.
        """
        weight = col("weight") if "weight" in examples.columns else lit(1.0)
        label_index = (
            array_position(lit(list(labels)), col(label_col).cast("string")) - 1
        )
        indexed = examples.select(
            label_index.alias("label"), weight.alias("weight"), "features"
        ).filter("label >= 0")
        label_ids = examples.sparkSession.range(len(labels), numPartitions=1)
        placeholders = label_ids.selectExpr(
            "id", "1D AS weight", "CAST(array() AS array<string>) AS terms"
        )
        num_features = examples.schema["features"].metadata["ml_attr"]["num_attrs"]
        model = estimator.setWeightCol("weight").fit(
            indexed.union(with_features(placeholders, num_features))
        )
        label_converter = IndexToString(
            inputCol="prediction", outputCol="predicted", labels=list(labels)
        )
        return cls(PipelineModel([model, label_converter]))

    @classmethod
    def load(cls, location: str) -> TermClassifier:
        return cls(PipelineModel.load(str(location)))

    def save(self, location: str) -> None:
        """Save the pipeline to ``location``, which must not already exist."""
        self.pipeline.save(str(location))

    @property
    def dimensions(self) -> int:
        return self.pipeline.stages[0].numFeatures

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the ``predicted`` label and ``chances``, a map from each label to its probability."""
        if "features" not in df.columns:
            return self.predict(with_features(df, self.dimensions)).drop("features")
        probabilities = map_from_arrays(
            lit(self.pipeline.stages[-1].getLabels()), vector_to_array("probability")
        )
        return self.pipeline.transform(df).select(
            *df.columns, "predicted", probabilities.alias("chances")
        )
