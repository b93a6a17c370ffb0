"""Predefined jobs that run each corpus operator with production settings on the tables in a data directory.

``documents.parquet`` has ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``, ``labels.parquet`` has ``doc_id``
and ``toxic``, and ``pages.parquet`` has ``page_id``, ``url`` and ``html``.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsrisk.llm.collocations import mine_collocations
from newsrisk.llm.corpus import is_in_fold
from newsrisk.llm.language import identify_languages, learn_profiles
from newsrisk.llm.licenses import scan_licenses
from newsrisk.llm.line_dedup import dedup_lines
from newsrisk.llm.merkle import (
    LEAF_FIELDS,
    build_manifest,
    compute_root_from_proof,
    leaf_digest,
)
from newsrisk.llm.mixing import PLAN_COLUMNS, plan_mix, assign_round_robin_weights
from newsrisk.llm.packing import pack_pieces
from newsrisk.llm.personal_data import PII_KINDS, format_spans, find_personal_data
from newsrisk.llm.quality import evaluate_quality
from newsrisk.llm.simhash import cluster_near_duplicates
from newsrisk.llm.tokenizing import tokenize_pieces
from newsrisk.llm.toxicity import score_toxicity, train_toxicity
from newsrisk.llm.wrappers import extract_main_text

SOURCE_WEIGHTS = (1, 2, 3)
TOKENIZER_FILENAME = "word_bpe_49k.json"
SEQUENCE_LENGTH = 4096
EOS_TOKEN_ID = 1


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without blocks duplicated from earlier documents, and the deleted line count."""
    deduplicated = dedup_lines(read_documents(spark, data_dir))
    return deduplicated.select(
        "doc_id", "text", F.size("deleted_lines").cast("long").alias("n_deleted_lines")
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license, all licenses it declares, and the ids of the matched license sentences."""
    csv_cols = (
        F.array_join(name, ",").alias(name) for name in ("licenses", "sentence_ids")
    )
    return scan_licenses(read_documents(spark, data_dir)).select(
        "doc_id", "license", *csv_cols
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training the profiles on two thirds of the corpus and holding out the rest."""
    docs = read_documents(spark, data_dir)
    held_out = is_in_fold(3, 1)
    predictions = identify_languages(docs, learn_profiles(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "margin"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word counts, distances to the nearest language profile, and quality filter result."""
    return evaluate_quality(read_documents(spark, data_dir)).drop("digest")


def mix_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the words to sample from each document for a corpus-sized mix, with round-robin source weights 1, 2, 3."""
    docs = read_documents(spark, data_dir)
    plan = plan_mix(
        docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS), keep_text=False
    )
    return plan.select("doc_id", *PLAN_COLUMNS, "source")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, training on the labels of four fifths of the corpus and holding out the rest."""
    docs = read_documents(spark, data_dir)
    held_out = is_in_fold(5, 0)
    model = train_toxicity(
        docs, spark.read.parquet(f"{data_dir}/labels.parquet").filter(~held_out)
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    scores = score_toxicity(docs, model)
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "worst_sentence"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus per-kind counts and a SHA-256 digest of the unobfuscated ones."""
    unobfuscated_spans = F.filter("spans", lambda span: ~span["disguised"])

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(unobfuscated_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return find_personal_data(read_documents(spark, data_dir)).select(
        "doc_id",
        *map(count_spans, PII_KINDS),
        F.sha2(format_spans(unobfuscated_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and the smallest id in its near-duplicate cluster."""
    fingerprint = F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint")
    return cluster_near_duplicates(read_documents(spark, data_dir)).select(
        "doc_id", fingerprint, "component_id"
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the packed training sequences, with a checksum instead of token ids."""
    pieces = tokenize_with_checksums(read_documents(spark, data_dir), tokenizer_dir)
    return pack_pieces(pieces.drop("token_ids"), SEQUENCE_LENGTH)


def tokenize_with_checksums(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize ``docs`` into pieces with a CRC-32 of their token ids. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILENAME
    )
    return tokenize_pieces(
        docs, tokenizer_file, SEQUENCE_LENGTH, EOS_TOKEN_ID
    ).withColumn("ids_crc32", F.crc32("token_ids"))


def build_audited_manifest(docs: DataFrame, copy_text_col: str) -> DataFrame:
    """Build the Merkle manifest and verify each document's proof against the copy of its text in ``copy_text_col``."""
    copied_leaf = leaf_digest(
        [copy_text_col if name == "text" else name for name in LEAF_FIELDS]
    )
    siblings = F.array_join(
        F.transform("proof", lambda step: F.concat(step["before"], step["after"])), ""
    )
    manifest = build_manifest(
        docs.withColumn("copied_leaf", copied_leaf), keep=["copied_leaf"]
    )
    digests = F.sha2(siblings, 256).alias("proof_sha256"), compute_root_from_proof(
        "copied_leaf"
    ).alias("folded_root")
    audited = manifest.select("doc_id", "leaf", "subroot", "root", *digests)
    return audited.withColumn("verified", F.col("folded_root") == F.col("root"))


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 2,000 most strongly associated phrases of two to four words for each language."""
    return mine_collocations(read_documents(spark, data_dir))


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's article text, removing site boilerplate."""
    texts = extract_main_text(spark.read.parquet(f"{data_dir}/pages.parquet"))
    return texts.select(
        "page_id",
        "url",
        "text",
        F.length("text").cast("long").alias("n_chars"),
        "aligned_pages",
    )
