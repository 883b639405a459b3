import base64
import os
import struct
from pathlib import Path

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from pulselake.llm.byte_bpe import (
    RANK_FILE,
    SPLIT_PATTERN,
    ByteBpe,
    decode_tokens,
    encode_and_decode,
    encode_texts,
)
from tests.llm.corpus import collect_sorted_by_id, make_documents_df, with_extra_columns

TEXTS = [
    None,
    "",
    "It's  fine.\n\n",
    "<|endoftext|>",
    "漢字。😀\0",
    "word, " * 30_000,
    "x" * 70_000 + " " * 3000 + "y\n" * 9,
]


@pytest.fixture(scope="module")
def whole_text_encoding():
    lines = Path(os.environ["TOKENIZER_DIR"], RANK_FILE).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "whole", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def eager_cutter():
    return ByteBpe(piece_chars=1)


@settings(deadline=None, database=None, max_examples=500)
@given(
    text=st.text("  \n\t\r\x1c\u00a0\u2003'sllrevA1٣.,_漢。é😀", max_size=40)
    | st.text(max_size=20)
)
def test_splitting_at_every_safe_boundary_preserves_token_ids(
    whole_text_encoding, eager_cutter, text
):
    assert eager_cutter.encode(text).tolist() == whole_text_encoding.encode_ordinary(
        text
    )


@pytest.mark.parametrize("ending", ["", "a", " a", "\na"])
def test_encodes_long_whitespace_runs(whole_text_encoding, eager_cutter, ending):
    text = "a" + "\n" * 1001 + ending
    assert eager_cutter.encode(text).tolist() == whole_text_encoding.encode_ordinary(
        text
    )
    long_text = "\n" * 1_100_000 + ending
    assert eager_cutter.decode(eager_cutter.encode(long_text)) == long_text.encode()


def test_token_ids_match_reference_and_round_trip(spark, whole_text_encoding):
    docs = make_documents_df(spark, TEXTS)
    tokenizer = ByteBpe()
    two_step_df = decode_tokens(encode_texts(docs, tokenizer), tokenizer)
    one_step_df = encode_and_decode(docs, tokenizer)
    for text, two_step_row, one_step_row in zip(
        TEXTS,
        collect_sorted_by_id(two_step_df),
        collect_sorted_by_id(one_step_df),
        strict=True,
    ):
        expected_ids = whole_text_encoding.encode_ordinary(text or "")
        assert (
            two_step_row.token_ids == expected_ids
            and two_step_row.decoded == one_step_row.decoded == (text or "").encode()
        )
        assert (one_step_row.n_tokens, one_step_row.packed_ids) == (
            len(expected_ids),
            struct.pack(f"<{len(expected_ids)}I", *expected_ids),
        )


def test_decode_returns_raw_bytes_or_null(spark):
    tokenizer = ByteBpe()
    token_id_lists = [
        tokenizer.encode("😀")[:1].tolist(),
        [],
        None,
        [1, None],
        [60_000],
        [-1],
    ]
    rows = decode_tokens(
        spark.createDataFrame(
            [(ids,) for ids in token_id_lists], "token_ids array<int>"
        ),
        tokenizer,
    ).collect()
    assert [row.decoded for row in rows] == [
        "😀".encode()[:3],
        b"",
        None,
        None,
        None,
        None,
    ]


def test_handles_edge_case_inputs(spark):
    docs = with_extra_columns(
        make_documents_df(spark, ["a b"] * 2, [None, None]), "n_tokens", "decoded"
    )
    assert [
        (row.n_tokens, row.decoded, row.node)
        for row in encode_and_decode(docs, ByteBpe()).collect()
    ] == [(2, b"a b", "mine")] * 2
    assert encode_and_decode(docs.limit(0), ByteBpe()).count() == 0
