"""Cluster near-duplicate documents by the Hamming distance of their SimHash fingerprints."""

from itertools import islice, repeat

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsrisk.llm.components import connected_components
from newsrisk.llm.corpus import IDENTITY_COLUMNS, digest, join_by_identity, map_texts
from newsrisk.llm.vantage_trees import BITS, SHARD_SIZE, find_near_duplicate_edges
from newsrisk.operators.groups import first_row_per_key, skew_safe_join
from newsrisk.sources.folders import materialize

SHINGLE_SIZE = 4
MAX_HAMMING_DISTANCE = 4
HASH_SEED = 42

# The largest batch whose per-bit counts cannot overflow uint16.
_SHINGLES_PER_BATCH = 2**16 - 1


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_SIZE,
    max_distance: int = MAX_HAMMING_DISTANCE,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Return ``doc_id``, ``digest``, ``fingerprint`` (a signed long) and ``component_id`` for each row of ``docs``.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits, and ``component_id`` is the
    smallest id in the document's connected component. The search is exact, so no link is missed. Fingerprints are
    deduplicated first, so exact duplicates add no search cost.

    Null, empty or blank text has fingerprint 0, which is matched like any other; long text is not truncated.
    Duplicate rows get the same result. Rows with a null id are clustered normally, and ``component_id`` is null only
    if every id in the component is null. Other columns are ignored, and empty input produces empty output.
    """
    return _with_component_ids(docs, shingle_words, max_distance, shard_size).drop(
        "root"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_SIZE,
    max_distance: int = MAX_HAMMING_DISTANCE,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Keep one row of ``docs`` per cluster from ``cluster_near_duplicates``, with all columns unchanged.

    The row with the smallest id is kept. Ties between equal or null ids are broken by the text hash.
    """
    members = _with_component_ids(docs, shingle_words, max_distance, shard_size).select(
        "root", *IDENTITY_COLUMNS
    )
    representatives = first_row_per_key(
        members, ["root"], [F.col("doc_id").isNull(), *IDENTITY_COLUMNS]
    ).select(*IDENTITY_COLUMNS)
    return join_by_identity(docs, representatives, "left_semi", once=True)


def _with_component_ids(
    docs: DataFrame, shingle_words: int, max_distance: int, shard_size: int
) -> DataFrame:
    doc_fingerprints = materialize(
        map_texts(
            docs,
            lambda text: (simhash(text, shingle_words),),
            "fingerprint long",
            digest(),
        ),
        "simhashes",
    )
    vertices = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")),
        "fingerprints",
    )
    roots = connected_components(
        find_near_duplicate_edges(vertices, max_distance, shard_size)
    ).toDF("fingerprint", "root")
    with_roots = vertices.join(roots, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    component_ids = with_roots.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    components = skew_safe_join(
        with_roots.drop("first_id"), component_ids, ["root"], ["fingerprint"]
    )
    return skew_safe_join(
        doc_fingerprints, components, ["fingerprint"], IDENTITY_COLUMNS
    )


def simhash(text: str, shingle_words: int = SHINGLE_SIZE) -> int:
    """Return the signed 64-bit SimHash. A bit is set if it is set in more than half of the shingles' XXH64 hashes.

    Only A to Z are lowercased, and words are split on ASCII whitespace. A text shorter than a shingle forms one shingle.
    """
    words = text.encode().lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))
    bit_counts = np.zeros(BITS, np.int64)
    num_shingles = len(words) - width + 1 if words else 0
    for start in range(0, num_shingles, _SHINGLES_PER_BATCH):
        batch = np.fromiter(
            hashes, "<u8", min(_SHINGLES_PER_BATCH, num_shingles - start)
        )
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles), "little", signed=True
    )
