"""Fingerprint documents with context-triggered piecewise hashing (Kornblum, 2006).

A rolling hash over the last seven bytes triggers a chunk boundary whenever it falls below a threshold, on average once
per block size. Each chunk contributes one symbol to the signature, in order. Boundaries depend only on the bytes
immediately before them, so an edit changes only the symbols of the chunks it touches.

The fingerprint format is ``block size:signature:signature at twice that size``, with the block size chosen to give
about 32 to 64 two-character symbols. Fingerprints are compared by edit distance at a common block size.
"""

import string
import zlib
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from newsrisk.llm.corpus import extend_schema, map_texts, slices, sanitize_text

WINDOW_SIZE = 7
MIN_BLOCK_SIZE = 2
MIN_CHUNKS = 16
TARGET_CHUNKS = 64
MAX_CHUNKS = 128
MAX_HALVINGS = 3
# Unrelated texts can share isolated short chunks, so a nonzero similarity requires this many consecutive common symbols.
MIN_COMMON_RUN = 4

_BASE64_ALPHABET = (
    string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/"
)
_SYMBOLS = ["".join(pair) for pair in product(_BASE64_ALPHABET, repeat=2)]
# An odd number near 2**32 divided by the golden ratio, which spreads the window's bytes over the hash's high bits.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the ``fingerprint`` of the full text for each row of ``docs``.

    Null text is treated as empty and has empty signatures. Identical texts, including duplicate rows, get identical
    fingerprints. Null ids are allowed, other columns are ignored, and empty input produces empty output.
    """
    return map_texts(
        docs, lambda text: (compute_fingerprint(text),), "fingerprint string"
    )


def compare_texts(docs: DataFrame, other_cols: Sequence[str]) -> DataFrame:
    """Compare each row's ``text`` with the texts in ``other_cols``, such as other versions of the page.

    The text columns are replaced by ``fingerprint`` and, for each other column, ``<name>_fingerprint`` and its
    ``likeness`` score as ``near_<name>``. Texts are handled as in ``fingerprint_documents``. The remaining columns pass
    through unless their names collide with an added column.
    """
    text_cols = ["text", *other_cols]
    fingerprint_cols = ["fingerprint", *(f"{name}_fingerprint" for name in other_cols)]
    score_cols = [f"near_{name}" for name in other_cols]
    texts = docs.drop(*fingerprint_cols, *score_cols).withColumns(
        {name: sanitize_text(name) for name in text_cols}
    )
    added_fields = [
        *(f"{name} string" for name in fingerprint_cols),
        *(f"{name} double" for name in score_cols),
    ]
    schema = extend_schema(texts.drop(*text_cols), ", ".join(added_fields))

    def compare_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            base, *others = (
                [compute_fingerprint(text) for text in batch[name].to_pylist()]
                for name in text_cols
            )
            results = [
                base,
                *others,
                *(list(map(likeness, base, other)) for other in others),
            ]
            yield pa.record_batch(
                [*batch.drop_columns(text_cols).columns, *map(pa.array, results)],
                names=schema.names,
            )

    return texts.mapInArrow(compare_batches, schema)


def compute_fingerprint(text: str) -> str:
    """Compute the fingerprint of a text's UTF-8 bytes."""
    data = text.encode()
    hashes = _rolling_hashes(data)

    def count_chunks(size: int) -> int:
        return np.count_nonzero(_trigger_mask(hashes, size)[:-1]) + 1

    block_size = MIN_BLOCK_SIZE
    # Repetitive text has few distinct windows, so it triggers boundaries either constantly or never.
    while (
        block_size * TARGET_CHUNKS < len(data) or count_chunks(block_size) > MAX_CHUNKS
    ):
        block_size *= 2
    min_size = max(MIN_BLOCK_SIZE, block_size >> MAX_HALVINGS)
    while (
        block_size > min_size
        and count_chunks(block_size) < MIN_CHUNKS
        and count_chunks(block_size // 2) <= MAX_CHUNKS
    ):
        block_size //= 2
    return f"{block_size}:{_compute_signature(data, hashes, block_size)}:{_compute_signature(data, hashes, 2 * block_size)}"


def likeness(left: str, right: str) -> float:
    """Return the similarity of two fingerprints: 1 if equal, 0 if they share no block size or run of symbols."""
    left_sigs = _parse_signatures(left)
    right_sigs = _parse_signatures(right)
    return max(
        (
            _signature_similarity(left_sigs[size], right_sigs[size])
            for size in left_sigs
            if size in right_sigs
        ),
        default=0.0,
    )


def edit_distance(left: str, right: str) -> int:
    """Return the insertion/deletion edit distance, using a bit-parallel longest common subsequence algorithm."""
    char_masks: dict[str, int] = {}
    for position, char in enumerate(left):
        char_masks[char] = char_masks.get(char, 0) | 1 << position
    unmatched = full_mask = (1 << len(left)) - 1
    for char in right:
        matches = unmatched & char_masks.get(char, 0)
        unmatched = (unmatched + matches | unmatched - matches) & full_mask
    return len(right) - len(left) + 2 * unmatched.bit_count()


def _rolling_hashes(data: bytes) -> np.ndarray:
    """Return the polynomial hash of the window ending at each byte."""
    padded = np.frombuffer(bytes(WINDOW_SIZE - 1) + data, np.uint8).astype(np.uint32)
    hashes = np.ones(len(data), np.uint32)
    for offset in range(WINDOW_SIZE):
        hashes += padded[offset : offset + len(data)]
        hashes *= _HASH_MULTIPLIER
    return hashes


def _trigger_mask(hashes: np.ndarray, block_size: int) -> np.ndarray:
    return hashes < 2**32 // block_size


def _compute_signature(data: bytes, hashes: np.ndarray, block_size: int) -> str:
    boundaries = [
        0,
        *(np.flatnonzero(_trigger_mask(hashes, block_size)) + 1).tolist(),
        len(data),
    ]
    checksums = [
        zlib.crc32(data[start:end])
        for start, end in pairwise(boundaries)
        if start < end
    ]
    return "".join([_SYMBOLS[checksum % len(_SYMBOLS)] for checksum in checksums])


def _parse_signatures(fingerprint: str) -> dict[int, str]:
    """Return the signatures keyed by block size. Decoding as UTF-16 packs each two-character symbol into one character."""
    block_size, *signatures = fingerprint.split(":")
    return {
        int(block_size) << i: signature.encode().decode("utf-16-le")
        for i, signature in enumerate(signatures)
    }


def _signature_similarity(left: str, right: str) -> float:
    if left == right:
        return 1.0
    run_length = min(MIN_COMMON_RUN, len(left), len(right))
    if not any(
        left[i : i + run_length] in right for i in range(len(left) - run_length + 1)
    ):
        return 0.0
    return 1 - edit_distance(left, right) / (len(left) + len(right))
