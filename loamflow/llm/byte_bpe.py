"""Byte-level BPE encoding and decoding with tiktoken and a local rank file."""

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from loamflow.llm.batches import (
    with_arrow_columns,
    to_list_array,
    cache_per_worker,
    decode_utf8,
    encode_utf8,
)
from loamflow.llm.vocabularies import read_vocabulary

# Pre-tokenization pattern used to train the rank files. Each match is encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Positions where a SPLIT_PATTERN match always ends: between non-whitespace and whitespace, and
# between a letter or digit and punctuation. The character classes are listed explicitly so that
# differences between Unicode versions cannot make a split unsafe.
_SAFE_SPLIT_PATTERN = regex.compile(
    r"(?<=\S)(?=[\x20\t\r\n])|(?<=[0-9A-Za-zぁ-ゖ一-龥])(?=[!\"+,./:;?、。，])"
)
# tiktoken's regex engine stores a backtracking entry per character in a whitespace run and fails
# at one million. To stay well below that limit, long runs are encoded separately as a single match.
_LONG_WHITESPACE_PATTERN = regex.compile(r"(?<!\s)(\s{4096,}(?!\S))")
CHUNK_CHARS = 1 << 16


def iter_safe_chunks(text: str, chunk_chars: int) -> Iterator[str]:
    """Split text at the first safe boundary after every ``chunk_chars`` characters, preserving its tokenization."""
    start = 0
    while len(text) - start > chunk_chars and (
        boundary := _SAFE_SPLIT_PATTERN.search(text, start + chunk_chars)
    ):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


class ByteBpe:
    """Byte-level BPE codec built from the contents of a rank file, with no special tokens."""

    def __init__(self, rank_data: bytes, chunk_chars: int = CHUNK_CHARS):
        lines = map(bytes.split, rank_data.strip().splitlines())
        self._ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self._splitting = self._encoding(SPLIT_PATTERN)
        self._unsplit = None
        self._chunk_chars = chunk_chars

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "local", pat_str=pattern, mergeable_ranks=self._ranks, special_tokens={}
        )

    def _encoded_chunks(self, text: str) -> Iterator[np.ndarray]:
        parts = (
            _LONG_WHITESPACE_PATTERN.split(text)
            if len(text) > self._chunk_chars
            else [text]
        )
        for index, part in enumerate(parts):
            if index % 2:
                self._unsplit = self._unsplit or self._encoding(r"\s+")
                yield self._unsplit.encode_to_numpy(part, disallowed_special=())
            else:
                for chunk in iter_safe_chunks(part, self._chunk_chars):
                    yield self._splitting.encode_to_numpy(chunk, disallowed_special=())

    def encode(self, text: str) -> np.ndarray:
        """Encode the full text as token ids."""
        return np.concatenate(list(self._encoded_chunks(text))).astype(np.int32)

    def decode(self, ids: np.ndarray) -> bytes:
        """Decode token ids to raw bytes, which may not be valid UTF-8."""
        chunks = (
            ids[start : start + CHUNK_CHARS].tolist()
            for start in range(0, len(ids), CHUNK_CHARS)
        )
        return b"".join(map(self._splitting.decode_bytes, chunks))


def encode_texts(
    docs: DataFrame,
    rank_file: str,
    *,
    text: str = "text",
    round_trip: bool = False,
    chunk_chars: int = CHUNK_CHARS,
) -> DataFrame:
    """Add ``token_ids`` for each full text and, if ``round_trip`` is set, their ``decoded`` bytes.

    Null or empty text yields an empty array. Text longer than ``chunk_chars`` is encoded in chunks with
    the same result. Special token strings are treated as plain text. Rows are encoded independently:
    duplicates are preserved, other columns are passed through, and empty input yields empty output.
    """
    get_codec = cache_per_worker(
        docs.sparkSession, ByteBpe, read_vocabulary(rank_file), chunk_chars
    )

    def encode_batch(values: pa.Array) -> list:
        codec = get_codec()
        encoded = [codec.encode(value) for value in decode_utf8(values)]
        return [
            to_list_array(encoded),
            *([[codec.decode(ids) for ids in encoded]] if round_trip else []),
        ]

    return with_arrow_columns(
        docs,
        encode_utf8(text),
        "token_ids array<int>" + (", decoded binary" if round_trip else ""),
        encode_batch,
    )


def decode_tokens(
    df: DataFrame, rank_file: str, *, token_ids: str = "token_ids"
) -> DataFrame:
    """Add ``decoded``, the raw bytes for each token id array, even if they end mid-character.

    An empty array yields empty bytes. A null array, or one containing a null or unknown id, yields null.
    """
    get_codec = cache_per_worker(df.sparkSession, ByteBpe, read_vocabulary(rank_file))

    def decode_row(ids: pa.ListScalar) -> bytes | None:
        if not ids.is_valid or ids.values.null_count:
            return None
        try:
            return get_codec().decode(ids.values.to_numpy())
        except (KeyError, OverflowError):
            return None

    return with_arrow_columns(
        df,
        col(token_ids),
        "decoded binary",
        lambda id_lists: [list(map(decode_row, id_lists))],
    )
