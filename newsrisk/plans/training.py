"""Train a classifier, persist the model and generate predictions from the saved copy."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsrisk.operators.learning import (
    TRAIN,
    ComplementNaiveBayes,
    compute_split_accuracy,
)
from newsrisk.sources.folders import materialize
from newsrisk.sources.tables import VersionedTable

_OUTPUT_TABLES = ("model", "predictions", "accuracy")


def train_and_predict(
    df: DataFrame, keys: list[str], classifier: ComplementNaiveBayes, output_path: str
) -> DataFrame:
    """Train on the rows whose ``split`` is "train" and return a prediction for every row.

    Writes the ``model``, ``predictions`` and ``accuracy`` tables under ``output_path``. Use the "test" row of
    ``accuracy`` to evaluate the model. Predictions are generated from the saved model, so a later job that loads it
    can reproduce them.
    """
    spark = df.sparkSession
    examples = materialize(df, "examples")
    model_table, predictions_table, accuracy_table = (
        VersionedTable(spark, f"{output_path}/{name}") for name in _OUTPUT_TABLES
    )
    model = model_table.replace(
        classifier.train(examples.filter(F.col("split") == TRAIN))
    )
    predictions = predictions_table.replace(classifier.predict(examples, keys, model))
    accuracy_table.replace(compute_split_accuracy(predictions))
    return predictions
