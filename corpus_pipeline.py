"""Build packed training sequences from raw documents: filter, deduplicate, mix and pack.

Each stage is written as Parquet under ``spark.checkpoint.dir`` and read back as the input to the next stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsrisk.llm.mixing import mix_sources, assign_round_robin_weights
from newsrisk.llm.packing import pack_pieces
from newsrisk.llm.quality import QualityThresholds, drop_low_quality
from newsrisk.llm.queries import (
    SEQUENCE_LENGTH,
    SOURCE_WEIGHTS,
    tokenize_with_checksums,
    read_documents,
)
from newsrisk.llm.remnants import dedup_lines_without_remnants
from newsrisk.llm.simhash import drop_near_duplicates
from newsrisk.session import build_session
from newsrisk.sources.folders import materialize

# Output columns of every stage except the last. Extra input columns are ignored, regardless of name.
DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents, including null and empty texts. Duplicate rows are kept or dropped together."""
    return drop_low_quality(docs.select(*DOCUMENT_COLUMNS))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove blocks of lines that already appear in an earlier document, keeping every row.

    Exact duplicates become empty, as do remnants of near-duplicates and texts left too short for the quality rules.
    Null texts and rows without an id are unchanged, and duplicate rows get the same result.
    """
    return _to_document_schema(
        dedup_lines_without_remnants(
            docs.select(*DOCUMENT_COLUMNS), QualityThresholds.min_words
        )
    )


def simhash_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document per near-duplicate cluster. Null and empty texts form one cluster, as do duplicate rows."""
    return drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), shingle_words=4, max_distance=4
    )


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight, keeping their ids. Each source's last copy is truncated to fit its budget.

    Documents without words are dropped, null is treated as a regular source, and duplicate rows count separately.
    """
    return _to_document_schema(
        mix_sources(docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS))
    )


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the chunks of each document copy with token ids and sequence positions. Null text is treated as empty."""
    return pack_pieces(tokenize_with_checksums(docs), SEQUENCE_LENGTH)


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("simhash_dedup", simhash_dedup),
    ("mixing", mixing),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``<sf_dir>/documents.parquet``.

    Each stage reads long texts whole and breaks ties as its operator describes. If a stage keeps nothing, the rest
    give empty tables.
    """
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def _to_document_schema(df: DataFrame) -> DataFrame:
    return df.select(
        "doc_id",
        "text",
        "lang",
        "source",
        F.length("text").cast("long").alias("n_chars"),
    )


def main() -> None:
    """Run the pipeline on a data folder and write the packed output."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("data", help="folder with documents.parquet")
    parser.add_argument("output", help="new folder for the table of packed pieces")
    options = parser.parse_args()
    run(build_session(), options.data).write.parquet(options.output)


if __name__ == "__main__":
    main()
