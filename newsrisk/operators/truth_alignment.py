"""Realign ground-truth sheets that have inserted or deleted rows.

Labels are matched to links by position only, so one inserted or deleted row mislabels every later row in the sheet.
The predicted categories are accurate enough to locate these shifts.

Only positions and one-byte label codes are sent to the task that aligns a batch. All other columns are joined back by
position, so they stay distributed across the cluster regardless of batch size.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from newsrisk.functions.alignment import EncodedLabels, find_alignment_gaps
from newsrisk.functions.labels import (
    CATEGORIES,
    category_score,
    label_rank,
    percent,
    normalize_category,
)
from newsrisk.operators.evaluate import join_ground_truth
from newsrisk.operators.groups import get_shuffle_partitions
from newsrisk.schemas import LONG, ROW_KEY, STRING, build_schema
from newsrisk.sources.folders import materialize

# Gap penalty: a skip must gain more than this many matches, so a few wrong predictions aren't mistaken for a shift.
SKIP_COST = 3
SKIPPED_LINK, SKIPPED_TRUTH = "link", "truth"

_STEPS_SCHEMA = build_schema(
    batch_id=LONG, row_idx=LONG, truth_idx=LONG, skipped=STRING, batch_gain=LONG
)


class TruthAlignment:
    """Optimal sequence alignment of each batch's ``events`` with its ``truth`` sheet, with no limit on the offset.

    A pair of positions scores 1 if both have the same standard category. Missing rows and other values score 0,
    and negative positions are not aligned.
    """

    def __init__(self, events: DataFrame, truth: DataFrame, skip_cost: int = SKIP_COST):
        if skip_cost < 1:
            raise ValueError("A skip must cost at least 1.")
        self._events = events
        self._truth = truth.select(*ROW_KEY, "true_category")
        batches = _encode_and_group_by_batch(events, "category").cogroup(
            _encode_and_group_by_batch(truth, "true_category")
        )
        steps = batches.applyInArrow(
            lambda links, labels: _align_batch(links, labels, skip_cost), _STEPS_SCHEMA
        )
        self._steps = materialize(steps, "truth-alignment")

    def labels(self) -> DataFrame:
        """Return each event's aligned ``truth_idx`` and ``true_category``, both null for unmatched events.

        ``batch_gain`` is the score improvement over the unaligned sheet. The result can be used as ground truth.
        """
        labeled = self._with_label(self._steps.where(F.col("skipped").isNull()))
        return labeled.select(*ROW_KEY, "truth_idx", "true_category", "batch_gain")

    def skips(self) -> DataFrame:
        """Return the position and categories of each ``skipped`` link or truth row, showing where to fix the sheet."""
        skipped = self._with_label(self._steps.where(F.col("skipped").isNotNull()))
        joined = skipped.join(
            self._events.select(*ROW_KEY, "category"), ROW_KEY, "left"
        )
        return joined.select(
            "batch_id",
            "skipped",
            "row_idx",
            "truth_idx",
            "category",
            "true_category",
            "batch_gain",
        )

    def accuracy(self) -> DataFrame:
        """Return each batch's accuracy before and after alignment, and its count of realigned events (``moved``)."""

        def accuracy_pct(truth_col: str) -> Column:
            score = category_score("category", truth_col)
            return percent(F.count_if(score > 0), F.count(score))

        aligned = self.labels().withColumnRenamed("true_category", "aligned_category")
        joined = join_ground_truth(
            self._events.select(*ROW_KEY, "category"), self._truth
        ).join(aligned, ROW_KEY)
        return joined.groupBy("batch_id").agg(
            F.count("*").alias("events"),
            F.count_if(F.col("truth_idx") != F.col("row_idx")).alias("moved"),
            accuracy_pct("true_category").alias("accuracy_pct"),
            accuracy_pct("aligned_category").alias("aligned_accuracy_pct"),
        )

    def _with_label(self, steps: DataFrame) -> DataFrame:
        # Unmatched events join on their own position to avoid skew: a batch's null keys would all go to one task.
        keyed = steps.withColumn("_idx", F.coalesce("truth_idx", "row_idx"))
        joined = keyed.join(
            self._truth.withColumnRenamed("row_idx", "_idx"),
            ["batch_id", "_idx"],
            "left",
        )
        return joined.withColumn(
            "true_category",
            F.when(F.col("truth_idx").isNotNull(), F.col("true_category")),
        )


def _encode_and_group_by_batch(df: DataFrame, label_col: str) -> GroupedData:
    code = (
        F.coalesce(label_rank(normalize_category(label_col), CATEGORIES), F.lit(0))
        .cast("byte")
        .alias("code")
    )
    return (
        df.select(*ROW_KEY, code)
        .repartition(get_shuffle_partitions(df), "batch_id")
        .groupBy("batch_id")
    )


def _to_labels(table: pa.Table) -> EncodedLabels:
    positions, codes = (
        column.to_numpy()
        for column in table.sort_by("row_idx").select(["row_idx", "code"]).columns
    )
    is_valid = (positions >= 0) & (codes > 0)
    return EncodedLabels(positions[is_valid], codes[is_valid])


def _align_batch(links: pa.Table, truth: pa.Table, skip_cost: int) -> pa.Table:
    """Align one batch and return a ``_STEPS_SCHEMA`` table with one row per event and one per skip."""
    schema = to_arrow_schema(_STEPS_SCHEMA)
    if not len(links):
        return schema.empty_table()
    skips, gain = find_alignment_gaps(_to_labels(links), _to_labels(truth), skip_cost)
    skip_row_idx, skip_truth_idx, is_link = np.array(skips, np.int64).reshape(-1, 3).T
    positions = links["row_idx"].to_numpy()
    skipped_links = skip_row_idx[is_link == 1]
    offsets = skip_row_idx[is_link == 0].searchsorted(
        positions, "right"
    ) - skipped_links.searchsorted(positions)
    max_offsets = truth["row_idx"].to_numpy().max(initial=-1) - positions
    is_unmatched = (
        (positions < 0) | (offsets > max_offsets) | np.isin(positions, skipped_links)
    )

    def build_steps(
        row_idx: np.ndarray, truth_idx: pa.Array, skipped: list[str | None]
    ) -> pa.Table:
        batch_ids, gains = (
            np.full(len(row_idx), value)
            for value in (links["batch_id"][0].as_py(), gain)
        )
        return pa.table([batch_ids, row_idx, truth_idx, skipped, gains], schema=schema)

    skip_types = [SKIPPED_LINK if skip.is_link else SKIPPED_TRUTH for skip in skips]
    event_steps = build_steps(
        positions,
        pa.array(positions + offsets, mask=is_unmatched),
        [None] * len(positions),
    )
    return pa.concat_tables(
        [event_steps, build_steps(skip_row_idx, pa.array(skip_truth_idx), skip_types)]
    )
