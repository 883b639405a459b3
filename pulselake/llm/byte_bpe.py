"""Byte-level BPE encoding and decoding with tiktoken and a local rank file.

The file is read once on the driver and its ranks are serialized with the tasks. No shuffle is required.
"""

import base64
import os
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulselake.functions.sql import quoted
from pulselake.llm.batches import Columns, apply_text_udf
from pulselake.llm.columns import with_struct_fields

RANK_FILE = "byte_bpe_50k.tiktoken"
# The pre-tokenization pattern used to train the ranks. Tokens never span two matches.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
PIECE_CHARS = 2**16

_MAX_FILE_BYTES = 2**26
# Boundaries where text can be split without changing pre-tokenization on either side: before whitespace
# that follows non-whitespace, and at the end of a run of letters or digits. The character classes list only
# characters that are classified the same way in all Unicode versions.
_PUNCTUATION = r"!-/:-@\[-`{-~、。，"
_SAFE_BOUNDARY = re.compile(
    rf"(?<=\S)(?=[ \t\r\n])|(?<=[A-Za-z一-龥])(?=[0-9{_PUNCTUATION}])|(?<=[0-9])(?=[A-Za-z{_PUNCTUATION}])|\Z"
)
# tiktoken's regex engine overflows its stack on very long whitespace runs. Such a run is a single match,
# excluding its last character if more text follows.
_LONG_WHITESPACE = regex.compile(
    r"(?<!\p{White_Space})(\p{White_Space}{1000,})(?!\P{White_Space})"
)


class ByteBpe:
    """A tokenizer without special tokens. ``rank_file`` defaults to ``RANK_FILE`` in ``$TOKENIZER_DIR``."""

    def __init__(
        self, rank_file: str | Path | None = None, piece_chars: int = PIECE_CHARS
    ) -> None:
        path = Path(rank_file or Path(os.environ["TOKENIZER_DIR"], RANK_FILE))
        if path.stat().st_size > _MAX_FILE_BYTES:
            raise ValueError(f"{path} is too large for a rank file")
        lines = map(bytes.split, filter(None, path.read_bytes().splitlines()))
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self._encoding = tiktoken.Encoding(
            path.stem, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self._ranks = ranks
        self._piece_chars = piece_chars
        self._unsplit = None

    def encode(self, text: str) -> np.ndarray:
        """Encode ``text`` as little-endian uint32 token IDs. Long texts are encoded in chunks."""
        if len(text) <= self._piece_chars:
            return np.array(self._encoding.encode_ordinary(text), "<u4")
        return np.concatenate(
            [np.array(ids, "<u4") for ids in self._encode_pieces(text)]
        )

    def decode(self, ids: np.ndarray) -> bytes:
        """Decode token IDs to raw bytes, which may end in an incomplete UTF-8 sequence."""
        starts = range(0, len(ids), PIECE_CHARS)
        return b"".join(
            self._encoding.decode_bytes(ids[start : start + PIECE_CHARS].tolist())
            for start in starts
        )

    def _encode_pieces(self, text: str) -> Iterator[list[int]]:
        start = 0
        while start < len(text):
            stop = _SAFE_BOUNDARY.search(text, start + self._piece_chars).start()
            for index, part in enumerate(_LONG_WHITESPACE.split(text[start:stop])):
                yield (
                    self._without_splitting() if index % 2 else self._encoding
                ).encode_ordinary(part)
            start = stop

    def _without_splitting(self) -> tiktoken.Encoding:
        if self._unsplit is None:
            self._unsplit = tiktoken.Encoding(
                "unsplit",
                pat_str="(?s).+",
                mergeable_ranks=self._ranks,
                special_tokens={},
            )
        return self._unsplit


def encode_texts(
    df: DataFrame, tokenizer: ByteBpe, text_col: str = "text"
) -> DataFrame:
    """Add ``token_ids``, an integer array that is empty for null or empty text.

    Special token strings are encoded as ordinary text, and invalid UTF-8 is replaced with U+FFFD.
    """

    def encode_batch(texts: list[bytes]) -> Columns:
        return [
            [
                tokenizer.encode(text.decode(errors="replace")).astype(np.int32)
                for text in texts
            ]
        ]

    return with_struct_fields(
        df, apply_text_udf(encode_batch, text_col, "token_ids array<int>")
    )


def decode_tokens(
    df: DataFrame, tokenizer: ByteBpe, ids_col: str = "token_ids"
) -> DataFrame:
    """Decode token IDs into a binary ``decoded`` column, null if the array is null or has a null or unknown ID."""

    def decode_row(token_ids: pa.ListScalar) -> bytes | None:
        if not token_ids.is_valid or token_ids.values.null_count:
            return None
        try:
            return tokenizer.decode(token_ids.values.to_numpy())
        except (KeyError, OverflowError):
            return None

    def decode_batch(batch: pa.Array) -> pa.Array:
        return pa.array([decode_row(token_ids) for token_ids in batch], pa.binary())

    return df.withColumn(
        "decoded", F.arrow_udf(decode_batch, "binary")(F.expr(quoted(ids_col)))
    )


def encode_and_decode(
    df: DataFrame, tokenizer: ByteBpe, text_col: str = "text"
) -> DataFrame:
    """Encode and decode in one pass, adding ``n_tokens``, ``packed_ids`` and ``decoded``.

    Null text is treated as empty. ``packed_ids`` stores each ID as a little-endian uint32, the format that
    training jobs memory-map.
    """

    def round_trip(texts: list[bytes]) -> Columns:
        encoded = [tokenizer.encode(text.decode(errors="replace")) for text in texts]
        return (
            list(map(len, encoded)),
            [ids.tobytes() for ids in encoded],
            list(map(tokenizer.decode, encoded)),
        )

    return with_struct_fields(
        df,
        apply_text_udf(
            round_trip, text_col, "n_tokens long, packed_ids binary, decoded binary"
        ),
    )
