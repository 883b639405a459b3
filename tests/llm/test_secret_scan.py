"""Tests for secret scanning and redaction. All keys, tokens and passwords in this file are synthetic."""

import random
import re
import string
from collections import Counter

import numpy as np
import pytest

from pulselake.llm.secret_scan import (
    benjamini_hochberg,
    randomness_statistics,
    redact_secrets,
    scan_secrets,
)
from tests.llm.corpus import (
    collect_sorted_by_id,
    make_documents_df,
    physical_plan,
    with_extra_columns,
)

ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    re.I | re.A,
)
BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase


def find_known_secret_formats(text):
    matches = [
        (m.start(), 0, m.end(), "assign")
        for m in ASSIGNMENT.finditer(text)
        if len(m[2]) >= 6
    ]
    matches += [
        (m.start(), 1, m.end(), "access")
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 20
    ]
    matches += [
        (m.start(), 2, m.end(), "hex")
        for m in re.finditer("[0-9a-f]+", text)
        if len(m[0]) >= 24
    ]
    return [(kind, start, end) for start, _, end, kind in sorted(matches)]


def make_fuzz_texts():
    rng = random.Random(1)
    parts = [
        "token",
        "API_KEY",
        "ſecret",
        "passwd'",
        " = ",
        ":",
        '"',
        "AKIA",
        "0123456789ab",
        "QW34ER56",
        " ",
        "😀",
        "\ufeff",
        "\n",
    ]
    edge_cases = [
        None,
        "",
        "token:token:abcdef",
        "AKIA" + "1" * 15,
        "AKIA" + "1" * 30,
        "é " * 5 + "a" * 24,
    ]
    return (
        edge_cases
        + ["".join(rng.choices(parts, k=40)) for _ in range(300)]
        + ["ü token=abcdefg " * 20_000]
    )


def test_known_secret_formats_match_regex_reference(spark):
    texts = make_fuzz_texts()
    for row, text in zip(
        collect_sorted_by_id(scan_secrets(make_documents_df(spark, texts))),
        texts,
        strict=True,
    ):
        assert [
            tuple(span) for span in row.secrets if span.kind != "random"
        ] == find_known_secret_formats(text or "")


def test_redaction_replaces_exactly_the_detected_spans(spark):
    docs_df = make_documents_df(spark, make_fuzz_texts())
    for scanned, redacted in zip(
        collect_sorted_by_id(scan_secrets(docs_df)),
        collect_sorted_by_id(redact_secrets(docs_df, marker="#")),
        strict=True,
    ):
        chars = list(scanned.text or "")
        for _, start, end in scanned.secrets:
            chars[start:end] = "#" * (end - start)
        assert redacted.text == (scanned.text and re.sub("#+", "#", "".join(chars)))


@pytest.mark.parametrize("length", [20, 77, 400])
def test_randomness_statistics_match_reference_formulas(spark, length):
    symbols = np.random.default_rng(length).integers(62, size=length)
    token = "".join(BASE62[symbol] for symbol in symbols)
    stats = spark.sql(
        f"SELECT {randomness_statistics(repr(token), repr(BASE62))}"
    ).first()[0]
    widths, observed = (
        Counter(values * stats.cells // 62) for values in (np.arange(62), symbols)
    )
    expected = {cell: length * width / 62 for cell, width in widths.items()}
    z_scores = (symbols - 30.5) / np.arange(62).std()
    runs = 1 + np.count_nonzero(np.diff(symbols > 30))
    assert stats.uniformity == pytest.approx(
        sum(
            (observed[cell] - expected_count) ** 2 / expected_count
            for cell, expected_count in expected.items()
        )
    )
    assert stats.runs == pytest.approx(
        (runs - (length + 1) / 2) / np.sqrt((length - 1) / 4)
    )
    assert stats.serial == pytest.approx(
        z_scores[1:] @ z_scores[:-1] / np.sqrt(length - 1)
    )


def test_benjamini_hochberg_selects_all_p_values_up_to_largest_passing_rank(spark):
    p_values_sql = "transform(array(0.9D, 0.029D, 0.015D, 0.5D, 0.025D), p -> named_struct('p', p))"
    assert [
        result.p
        for result in spark.sql(
            f"SELECT {benjamini_hochberg(p_values_sql, 0.05)}"
        ).first()[0]
    ] == [0.015, 0.025, 0.029]
    assert (
        spark.sql(f"SELECT {benjamini_hochberg(p_values_sql, 0.04)}").first()[0] == []
    )


def test_detects_random_tokens_and_ignores_non_secrets(spark):
    rng = random.Random(2)
    alphabets = [
        BASE62,
        BASE62 + "+/",
        BASE62 + "-_",
        "0123456789ABCDEF",
        string.ascii_uppercase + "234567",
    ]
    keys = [
        "".join(rng.choices(alphabet, k=length))
        for alphabet in alphabets
        for length in (40, 64, 900) * 10
    ]
    non_secrets = [
        "internationalizations",
        "Donaudampfschifffahrtsgesellschaft",
        "AbstractSingletonProxyFactoryBean",
        "usr/local/share/applications/defaults",
        "MAXIMUM_NUMBER_OF_OPEN_CONNECTIONS",
        "how-to-bake-bread-in-30-minutes",
        "123e4567-e89b-12d3-a456-426614174000",
        "31415926535897932384626",
        "0000000000000000000000FF",
        BASE62,
    ]
    rows = collect_sorted_by_id(
        scan_secrets(
            make_documents_df(spark, [f"é {token}." for token in keys + non_secrets])
        )
    )
    flagged = [
        ("random", 2, len(row.text) - 1) in map(tuple, row.secrets) for row in rows
    ]
    assert np.mean(flagged[: len(keys)]) > 0.95
    assert [row.text for row in rows[len(keys) :] if row.secrets] == []


def test_detects_and_redacts_keys_in_urls(spark):
    rng = random.Random(3)
    # These URLs and keys are synthetic.
    url_specs = [
        ("é host.example/reset-password/", BASE62, 40),
        ("host.example/v1/keys/ghp_", BASE62, 36),
        ("host.example/signed-links/", BASE62 + "-_", 64),
        ("host.example/blob_", BASE62 + "+/", 64),
        ("host.example/by-id/sessionidentifier", "0123456789ABCDEF", 40),
    ]
    cases = [
        (prefix, "".join(rng.choices(alphabet, k=length)))
        for prefix, alphabet, length in url_specs * 40
    ]
    non_secrets = [
        "host.example/blog/how-to-bake-bread-in-30-minutes",
        "src/main_app/AbstractSingletonProxyFactoryBean",
    ]
    docs_df = make_documents_df(
        spark, [f"{prefix}{key}?x" for prefix, key in cases] + non_secrets
    )
    scanned = collect_sorted_by_id(scan_secrets(docs_df))
    redacted = collect_sorted_by_id(redact_secrets(docs_df))
    fully_redacted = []
    for (prefix, key), row, redacted_row in zip(cases, scanned, redacted, strict=False):
        spans = [span for span in row.secrets if span.kind == "random"]
        covers_key = (
            len(spans) == 1
            and spans[0].start <= len(prefix)
            and spans[0].end == len(prefix + key)
        )
        fully_redacted.append(covers_key and redacted_row.text.endswith("[REDACTED]?x"))
    assert np.mean(fully_redacted) > 0.95
    assert [row.text for row in scanned[len(cases) :] if row.secrets] == []


def test_handles_edge_case_inputs_and_avoids_python_udfs_and_shuffles(spark):
    docs_df = with_extra_columns(
        make_documents_df(spark, ["token=abcdef"] * 2, [None, None]),
        "secrets",
        "content",
        "hits",
        "original",
    )
    scanned = scan_secrets(docs_df).collect()
    assert [(row.content, len(row.secrets)) for row in scanned] == [("mine", 1)] * 2
    assert redact_secrets(docs_df).first().asDict() == docs_df.first().asDict() | {
        "text": "[REDACTED]"
    }
    assert scan_secrets(docs_df.limit(0)).count() == 0
    plan = physical_plan(scan_secrets(spark.range(9).selectExpr("string(id) AS text")))
    assert not re.search("Python|Arrow|Exchange", plan)
