"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import re
import string
import struct
from collections.abc import Iterable, Iterator, Sequence
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from newsrisk.llm.corpus import broadcast_model, extend_schema, slices, sanitize_text

ID_BYTES = 4
MAX_CACHED_WORDS = 800_000

_PIECE_SCHEMA = "piece int, start long, length long, token_ids binary"
# No two of these letters compose, so Unicode normalisation handles each one independently.
_LATIN_LETTERS = [chr(code) for code in range(0x180) if chr(code).isalpha()]
_PROBE_TEXT = "\n".join(
    f"It's  {letter}x{letter}{mark}{mark}\t12"
    for letter in "aZéß"
    for mark in string.punctuation
)


def tokenize_pieces(
    docs_df: DataFrame, tokenizer_file: str, max_length: int, end_id: int
) -> DataFrame:
    """Return one row per document piece: ``doc_id``, zero-based ``piece``, ``start``, ``length`` and ``token_ids``.

    Each document is encoded without special tokens and terminated with ``end_id``. Only documents longer than
    ``max_length`` tokens are split, into full pieces and a remainder; ``start`` is the piece's token offset in the
    document. ``token_ids`` holds little-endian uint32 values. ``tokenizer_file`` uses the JSON format of the
    ``tokenizers`` library and only needs to exist on the driver.

    A null or empty text produces one piece containing only ``end_id``. Every row is tokenized, including duplicates
    and rows with a null id. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    texts_df = docs_df.select("doc_id", sanitize_text().alias("text"))
    schema = extend_schema(texts_df.drop("text"), _PIECE_SCHEMA)
    piece_type = to_arrow_type(StructType.fromDDL(_PIECE_SCHEMA))
    # Workers reuse broadcast values across tasks, so the encoder's word cache is reused too.
    encoder = broadcast_model(
        docs_df, Encoder(Path(tokenizer_file).read_text(encoding="utf-8"))
    )

    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            row_indices, pieces = [], []
            for row_index, text in enumerate(
                batch["text"].cast(pa.binary()).to_pylist()
            ):
                ids = encoder.value.encode(text) + pack_ids([end_id])
                for piece_index, start in enumerate(
                    range(0, len(ids) // ID_BYTES, max_length)
                ):
                    piece_bytes = ids[
                        start * ID_BYTES : (start + max_length) * ID_BYTES
                    ]
                    row_indices.append(row_index)
                    pieces.append(
                        (piece_index, start, len(piece_bytes) // ID_BYTES, piece_bytes)
                    )
            columns = [
                batch["doc_id"].take(row_indices),
                *pa.array(pieces, piece_type).flatten(),
            ]
            yield pa.record_batch(columns, names=schema.names)

    return texts_df.mapInArrow(tokenize_batches, schema)


def pack_ids(ids: Sequence[int]) -> bytes:
    """Serialize token ids as little-endian uint32 values."""
    return struct.pack(f"<{len(ids)}I", *ids)


class Encoder:
    """A lazily loaded tokenizer that encodes word by word if doing so gives the same ids on a probe text."""

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json
        self._words: _WordIdCache | None = None
        self._by_word = False

    def encode(self, text: bytes) -> bytes:
        """Encode UTF-8 text as packed token ids."""
        if self._words is None:
            self._words = _WordIdCache(Tokenizer.from_str(self._definition))
            self._by_word = self._words.word_by_word(
                _PROBE_TEXT.encode()
            ) == self._words.whole(_PROBE_TEXT)
        return (
            self._words.word_by_word(text)
            if self._by_word
            else self._words.whole(text.decode())
        )


class _WordIdCache(dict):
    """A cache of packed token ids by word, with a hit rate of about 90%.

    On a cache miss, the tokenizer spends most of its time normalising and pre-tokenizing. For Latin letters followed by
    punctuation, those steps can be precomputed per letter, so such words are passed directly to the tokenizer's model.
    """

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self._tokenizer = tokenizer
        self._model = tokenizer.model
        pre_tokenized = {
            letter: self._model_input(f"a{letter}a") for letter in _LATIN_LETTERS
        }
        self._forms = {
            ord(letter): parts[0][1:-1]
            for letter, parts in pre_tokenized.items()
            if len(parts) == 1
        }
        letters = "".join(map(chr, self._forms))
        self._plain = re.compile(
            f"([a{letters}]+)([{re.escape(string.punctuation)}]*)"
        ).fullmatch

    def whole(self, text: str) -> bytes:
        return pack_ids(self._tokenizer.encode(text, add_special_tokens=False).ids)

    def word_by_word(self, text: bytes) -> bytes:
        return b"".join(map(self.__getitem__, text.split()))

    def __missing__(self, word: bytes) -> bytes:
        if not (match := self._plain(text := word.decode())):
            ids = self.whole(text)
        elif match[2]:
            ids = self[word[: -len(match[2])]] + self[word[-len(match[2]) :]]
        else:
            ids = pack_ids(
                [
                    token.id
                    for token in self._model.tokenize(text.translate(self._forms))
                ]
            )
        if len(self) >= MAX_CACHED_WORDS:
            self.clear()
        self[word] = ids
        return ids

    def _model_input(self, text: str) -> list[str]:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = normalizer.normalize_str(text) if normalizer else text
        return (
            [part for part, _ in pre_tokenizer.pre_tokenize_str(text)]
            if pre_tokenizer
            else [text]
        )
