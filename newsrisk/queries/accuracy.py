"""Queries that evaluate the accuracy of archived categories and the quality of the ground truth labels."""

from pyspark.sql import DataFrame, SparkSession

from newsrisk.operators import evaluate
from newsrisk.operators.truth_alignment import TruthAlignment
from newsrisk.schemas import ROW_KEY
from newsrisk.sources.folders import new_scratch_path
from newsrisk.sources.tables import VersionedTable, read_tables


def _read_events_and_truth(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "past_events", "category_rows")


def _load_scored_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate.score_events(*_read_events_and_truth(spark, data_dir))


def score_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each event's category against the ground truth row at its link's position."""
    return _load_scored_events(spark, data_dir).select(
        *ROW_KEY, "category", "true_category", "score", "alias_score"
    )


def overall_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute category accuracy over the whole archive, with the underlying counts."""
    return evaluate.compute_overall_accuracy(_load_scored_events(spark, data_dir))


def accuracy_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly and overall category accuracy, with a 95% bootstrap confidence interval."""
    return evaluate.compute_accuracy_interval(_load_scored_events(spark, data_dir))


def category_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix of true and predicted categories."""
    return evaluate.compute_confusion_matrix(*_read_events_and_truth(spark, data_dir))


def category_precision_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 for each of the six categories."""
    return evaluate.compute_precision_recall(*_read_events_and_truth(spark, data_dir))


def truth_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find URLs with conflicting ground truth labels across rows."""
    return evaluate.find_truth_conflicts(
        *read_tables(spark, data_dir, "link_rows", "category_rows")
    )


def truth_shift_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each batch's ground truth for an offset of one or two rows, which would silently distort its accuracy."""
    return evaluate.detect_truth_offsets(*_read_events_and_truth(spark, data_dir))


def align_truth_rows(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Align ground truth labels to events despite inserted or deleted rows, and write the gaps out for review."""
    alignment = TruthAlignment(*_read_events_and_truth(spark, data_dir))
    output_dir = output_path or new_scratch_path(spark, "truth-slips")
    VersionedTable(spark, f"{output_dir}/review").replace(alignment.skips())
    return alignment.labels()


def realigned_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each batch's accuracy before and after realigning its ground truth, to show the cost of misalignment."""
    return TruthAlignment(*_read_events_and_truth(spark, data_dir)).accuracy()
