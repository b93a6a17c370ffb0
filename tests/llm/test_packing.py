"""Tests for tokenization, chunking and sequence packing."""

import math
import os
import random
import struct
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from newsrisk.llm.packing import assemble_sequences, pack_bins, pack_pieces
from newsrisk.llm.queries import (
    TOKENIZER_FILENAME,
    tokenize_with_checksums,
    packed_pieces,
)
from newsrisk.llm.tokenizing import Encoder, pack_ids, tokenize_pieces
from tests.helpers import make_df, table, collect_tuples
from tests.llm import brute_force
from tests.llm.made_up import EDGE_CASE_ROWS, create_documents_df, prose

TEXT_FRAGMENTS = [
    *"aZéßİΣ'.,<|>1 \n\t\u00a0\u0301\x1c😀",
    "'s",
    "n't",
    "<|endoftext|>",
    "word",
    "日本",
]
CHUNK_COLUMNS = ["doc_id", "piece", "start", "length", "ids_crc32"]


def tokenizer_file(name: str = TOKENIZER_FILENAME) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def assert_packed(packed, capacity: int) -> int:
    """Assert that each sequence is contiguous from offset 0 and fits ``capacity``. Return the sequence count."""
    end_offsets = defaultdict(int)
    for sequence_id, offset, length in collect_tuples(
        packed, "sequence_id", "offset", "length"
    ):
        assert offset == end_offsets[sequence_id]
        end_offsets[sequence_id] += length
    assert max(end_offsets.values()) <= capacity
    return len(end_offsets)


def expected_chunks(rows) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_file())
    chunks = [
        (doc_id, *chunk)
        for doc_id, text, *_ in rows
        for chunk in brute_force.chunk_tokens(tokenizer, text, 4096, 1)
    ]
    return sorted(chunks, key=lambda chunk: (chunk[0] is not None, chunk))


@pytest.mark.parametrize("name", [TOKENIZER_FILENAME, "byte_bpe_50k.json"])
def test_encoder_matches_tokenizer(name):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    encoder = Encoder(tokenizer.to_str())

    @settings(max_examples=500, database=None, deadline=None)
    @given(
        st.lists(
            st.sampled_from(TEXT_FRAGMENTS) | st.characters(max_codepoint=0x24F),
            max_size=20,
        ).map("".join)
    )
    def assert_encodings_match(text):
        assert encoder.encode(text.encode()) == pack_ids(
            tokenizer.encode(text, add_special_tokens=False).ids
        )

    assert_encodings_match()


def test_pack_bins_pairs_large_items_and_uses_best_fit_for_small_items():
    lengths = [35, 70, 60, 55, 40, 34, 30, 10, 9]
    assert [
        [lengths[item] for item in members] for members in pack_bins(lengths, 100)
    ] == [
        [70, 30],
        [60, 40],
        [55, 35, 10],
        [34, 9],
    ]


@settings(database=None)
@given(st.lists(st.integers(0, 100), max_size=40))
def test_pack_bins_matches_reference(lengths):
    actual = [
        [lengths[item] for item in members] for members in pack_bins(lengths, 100)
    ]
    assert actual == brute_force.bins(lengths, 100)


def test_assemble_sequences_handles_edge_cases(spark):
    schema = "doc_id long, piece int, length long, token_ids binary, members string"
    chunks = make_df(
        spark,
        schema,
        [(None, 0, 1, b"aaaa", "extra")] * 2
        + [(1, 0, 0, b"", ""), (2, 0, None, None, "")],
    )
    sequences = assemble_sequences(pack_pieces(chunks, 8))
    assert collect_tuples(sequences, "length", "token_ids", "members.doc_id") == [
        (2, b"a" * 8, [None, None, 2, 1])
    ]
    assert assemble_sequences(pack_pieces(chunks.limit(0), 8)).count() == 0


@settings(database=None)
@given(st.lists(st.integers(34, 100), max_size=8))
def test_pack_bins_is_optimal_for_large_items(lengths):
    def count_min_bins(items: list[int]) -> int:
        if not items:
            return 0
        first, *rest = items
        choices = [
            rest,
            *(
                rest[:i] + rest[i + 1 :]
                for i, other in enumerate(rest)
                if first + other <= 100
            ),
        ]
        return 1 + min(map(count_min_bins, choices))

    assert len(pack_bins(lengths, 100)) == count_min_bins(lengths)


def test_packing_overhead_is_about_one_sequence_per_shard(spark):
    rng = random.Random(1)
    lengths = [min(1 + int(rng.expovariate(1 / 150)), 512) for _ in range(4_000)] + [
        77
    ] * 2_000
    packed = pack_pieces(
        make_df(spark, "length long", [(length,) for length in lengths]),
        512,
        shard_pieces=1_000,
    )
    assert collect_tuples(packed, "length") == sorted((length,) for length in lengths)
    assert assert_packed(packed, 512) <= 1.01 * math.ceil(sum(lengths) / 512) + 6


def test_document_tokens_round_trip_through_packing(spark):
    texts = [prose(n, 3 * n) for n in range(20)]
    tokenizer = Tokenizer.from_file(tokenizer_file())
    chunks = tokenize_pieces(
        create_documents_df(spark, enumerate(texts)), tokenizer_file(), 64, end_id=7
    )
    ids_by_chunk = {}
    for sequence in assemble_sequences(pack_pieces(chunks, 64)).collect():
        ids = struct.unpack(f"<{sequence.length}I", sequence.token_ids)
        ids_by_chunk |= {
            (chunk.doc_id, chunk.piece): ids[chunk.offset :][: chunk.length]
            for chunk in sequence.members
        }
    for doc_id, text in enumerate(texts):
        ids = [
            token
            for key in sorted(ids_by_chunk)
            if key[0] == doc_id
            for token in ids_by_chunk[key]
        ]
        assert ids == [*tokenizer.encode(text, add_special_tokens=False).ids, 7]


def test_handles_edge_case_rows(spark, odd_docs, no_docs):
    packed = pack_pieces(tokenize_with_checksums(odd_docs), 4096)
    assert collect_tuples(packed, *CHUNK_COLUMNS) == expected_chunks(EDGE_CASE_ROWS)
    assert_packed(packed, 4096)
    assert pack_pieces(tokenize_with_checksums(no_docs), 4096).count() == 0
    chunk_rows = [(length, "extra", "extra") for length in (None, -1, 9, 3)]
    edge_case_chunks = make_df(
        spark, "length long, offset string, _row string", chunk_rows
    )
    actual = collect_tuples(
        pack_pieces(edge_case_chunks, 4), "length", "_row", "sequence_id", "offset"
    )
    assert actual == [
        (None, "extra", 1, 3),
        (-1, "extra", 1, 3),
        (3, "extra", 1, 0),
        (9, "extra", 0, 0),
    ]


def test_chunking_and_packing_on_sample_data(spark, data_dir):
    packed = packed_pieces(spark, data_dir)
    expected = expected_chunks(row.values() for row in table(data_dir, "documents"))
    assert collect_tuples(packed, *CHUNK_COLUMNS) == expected
    assert (
        assert_packed(packed, 4096)
        <= math.ceil(sum(chunk[3] for chunk in expected) / 4096) + 1
    )
