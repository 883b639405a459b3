"""Detect and redact credentials using only built-in SQL functions.

Fixed patterns match the known formats. Any other long token is a candidate: its encoding is inferred from its
characters, and three tests measure how far it is from random text in that encoding. Its p-value is the probability
that ordinary text *of that length* would come as close, so a short token must look more random than a long
one. The Benjamini-Hochberg procedure then controls the false discovery rate within each document.
A token that matches no single encoding, such as a URL path, is tested on its maximal substrings in each encoding.

Each row is processed independently, so there is no shuffle.
"""

import re
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import DataFrame

from pulselake.functions.sql import literal, regex_full_match, quoted, with_columns
from pulselake.llm.columns import let, merge_spans, split_around_spans, prefix_sums

_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

# Known secret formats, in order of precedence: a regex, and a SQL predicate on its match.
PATTERNS = {
    "assign": (
        _ASSIGNMENT_PATTERN,
        f"length(regexp_extract(found.value, {literal(_ASSIGNMENT_PATTERN)}, 2)) >= 6",
    ),
    "access": (r"AKIA[A-Z0-9]{16,}", "true"),
    "hex": (r"[0-9a-f]{24,}", "true"),
}
RANDOM_KIND = "random"

# Below 20 characters the tests can't distinguish a key from a word.
_MIN_LENGTH_QUANTIFIER = "{20,}"
_CANDIDATE_PATTERN = f"[A-Za-z0-9+/_-]{_MIN_LENGTH_QUANTIFIER}"


@dataclass(frozen=True)
class Encoding:
    """A token encoding. ``departure`` is how much each character of ordinary text adds to the test statistic.

    Ordinary text means names, paths and padded or sequential numbers. The fewer character classes a
    letter-based alphabet has, the more uniformly such text is distributed over it.
    """

    pattern: str
    alphabet: str
    departure: float


# Smallest alphabet first. A single-case token without digits is treated as a word and tested against larger alphabets.
ENCODINGS = (
    Encoding("[0-9a-f]+", digits + "abcdef", 1.0),
    Encoding("[0-9A-F]+", digits + "ABCDEF", 1.0),
    Encoding("(?=.*[2-7])[A-Z2-7]+", ascii_uppercase + "234567", 0.5),
    Encoding("(?=.*[0-9])[0-9A-Z]+", digits + ascii_uppercase, 0.5),
    Encoding("(?=.*[0-9])[0-9a-z]+", digits + ascii_lowercase, 0.5),
    Encoding("[0-9A-Za-z]+", digits + ascii_uppercase + ascii_lowercase, 1.0),
    Encoding("[0-9A-Za-z+/]+", "+/" + digits + ascii_uppercase + ascii_lowercase, 1.0),
    Encoding("[0-9A-Za-z_-]+", "-_" + digits + ascii_uppercase + ascii_lowercase, 1.0),
)


def scan_secrets(
    docs: DataFrame, text: str = "text", false_discovery_rate: float = 0.05
) -> DataFrame:
    """Add ``secrets``: an array of ``(kind, start, end)`` with zero-based, end-exclusive code point offsets.

    ``kind`` is a key of ``PATTERNS``, or ``RANDOM_KIND``. Spans of different kinds may overlap; they are sorted
    by start, then by kind in that order. A null or empty text gives an empty array.
    """
    return with_columns(docs, secrets=_secret_spans(quoted(text), false_discovery_rate))


def redact_secrets(
    docs: DataFrame,
    text: str = "text",
    marker: str = "[REDACTED]",
    false_discovery_rate: float = 0.05,
) -> DataFrame:
    """Replace each run of overlapping secrets with ``marker``. Null texts and texts without secrets are unchanged."""
    # Slicing a fixed-width encoding is linear in the slice length. Prepend a byte-order mark (BOM) to
    # each slice so that the decoder doesn't mistake its first character for one.
    parts = split_around_spans("encode(original, 'UTF-32')", "runs", unit=4)
    decoded_parts = (
        f"transform({parts}, part -> decode(concat(X'0000FEFF', part), 'UTF-32'))"
    )
    redacted = let(
        f"IF(size(runs) = 0, original, array_join({decoded_parts}, {literal(marker)}))",
        original=quoted(text),
        runs=merge_spans(_secret_spans("original", false_discovery_rate)),
    )
    return with_columns(docs, **{text: redacted})


def randomness_statistics(token: str, alphabet: str) -> str:
    """Build a SQL struct of three randomness statistics for a ``token`` over ``alphabet``, whose size must be even.

    - ``uniformity``: chi-squared over ``cells`` bins of the alphabet, down to single symbols for long tokens.
    - ``runs``: the z-score of the number of runs above and below the alphabet's midpoint.
    - ``serial``: the z-score of the correlation between adjacent symbols.
    """
    alphabet_size = "length(sample.alphabet)"
    token_length = "length(sample.token)"
    n_bins = f"CAST(least({alphabet_size}, greatest(8, {token_length} DIV 5)) AS INT)"
    bin_probability = f"(ceil((cell + 1) * {alphabet_size} / {n_bins}) - ceil(cell * {alphabet_size} / {n_bins})) / {alphabet_size}"
    observed = "size(placed) - size(array_remove(placed, cell))"
    bin_indices = (
        "transform(symbols, symbol -> CAST(symbol * grid[0] DIV grid[1] AS INT))"
    )
    uniformity = let(
        _array_sum(
            f"sequence(0, {n_bins} - 1)",
            "cell",
            f"pow({observed}, 2) / ({bin_probability} * size(placed))",
        )
        + " - size(placed)",
        placed=let(bin_indices, grid=f"array({n_bins}, {alphabet_size})"),
    )
    pair_indices = "sequence(1, size(symbols) - 1)"
    product = "(symbols[at] - middle) * (symbols[at - 1] - middle)"
    scale = "sqrt(size(symbols) - 1)"
    return let(
        f"named_struct('cells', {n_bins}, 'uniformity', {uniformity}, "
        f"'runs', -{_array_sum(pair_indices, 'at', f'sign({product})')} / {scale}, "
        f"'serial', {_array_sum(pair_indices, 'at', product)} / ((pow({alphabet_size}, 2) - 1) / 12) / {scale})",
        sample=f"named_struct('token', {token}, 'alphabet', {alphabet})",
        symbols="transform(split(sample.token, ''), letter -> instr(sample.alphabet, letter) - 1)",
        middle=f"({alphabet_size} - 1) / 2",
    )


def benjamini_hochberg(test_results: str, false_discovery_rate: float) -> str:
    """Apply the Benjamini-Hochberg step-up procedure to an array of structs whose first field is the p-value ``p``."""
    is_significant = f"one.p * size(ranked) <= {false_discovery_rate}D * (at + 1)"
    significant_ranks = (
        f"transform(ranked, (one, at) -> IF({is_significant}, at + 1, 0))"
    )
    return let(
        f"slice(ranked, 1, coalesce(array_max({significant_ranks}), 0))",
        ranked=f"sort_array({test_results})",
    )


def _secret_spans(text: str, false_discovery_rate: float) -> str:
    spans_by_kind = {
        kind: f"filter({_regex_match_spans(pattern)}, found -> {predicate})"
        for kind, (pattern, predicate) in PATTERNS.items()
    }
    test_results = f"transform({_candidate_tokens()}, found -> struct({_p_value('found.value')} AS p, {_span_bounds('found')}))"
    spans_by_kind[RANDOM_KIND] = merge_spans(
        benjamini_hochberg(
            f"filter({test_results}, one -> one.p IS NOT NULL)", false_discovery_rate
        )
    )
    ranked_spans = ", ".join(
        f"transform({spans}, span -> struct(span.start AS start, {rank} AS rank, span.end AS end, '{kind}' AS kind))"
        for rank, (kind, spans) in enumerate(spans_by_kind.items())
    )
    sorted_spans = f"transform(sort_array(concat({ranked_spans})), span -> struct(span.kind AS kind, {_span_bounds('span')}))"
    return let(sorted_spans, content=f"coalesce({text}, '')")


def _span_bounds(span: str) -> str:
    return f"{span}.start AS start, {span}.end AS end"


def _candidate_tokens() -> str:
    """Build SQL for the long tokens in ``content`` that match an encoding, and the distinct matching substrings of the rest."""
    patterns = [
        f"[{re.escape(encoding.alphabet)}]{_MIN_LENGTH_QUANTIFIER}"
        for encoding in ENCODINGS
    ]
    substring_spans = ", ".join(
        _regex_match_spans(pattern, "outer_token.value") for pattern in patterns
    )
    absolute_span = "struct(outer_token.start + part.start AS start, outer_token.start + part.end AS end, part.value AS value)"
    distinct_spans = let(
        "filter(parts, (part, at) -> at = 0 OR part != get(parts, at - 1))",
        parts=f"sort_array(transform(concat({substring_spans}), part -> {absolute_span}))",
    )
    matches_encoding = regex_full_match(
        "outer_token.value", "|".join(encoding.pattern for encoding in ENCODINGS)
    )
    return f"flatten(transform({_regex_match_spans(_CANDIDATE_PATTERN)}, outer_token -> IF({matches_encoding}, array(outer_token), {distinct_spans})))"


def _regex_match_spans(pattern: str, text: str = "content") -> str:
    """Build SQL for the ``(start, end, value)`` of each match in ``text``, deriving offsets from cumulative lengths."""
    gaps = f"slice(split({text}, {literal(pattern)}), 1, size(hits))"
    ends = prefix_sums(
        f"zip_with({gaps}, hits, (gap, hit) -> length(gap) + length(hit))"
    )
    spans = f"zip_with(hits, {ends}, (hit, stop) -> struct(stop - length(hit) AS start, stop AS end, hit AS value))"
    return let(
        f"IF(size(hits) = 0, array(), {spans})",
        hits=f"regexp_extract_all({text}, {literal(pattern)}, 0)",
    )


def _p_value(token: str) -> str:
    """Build SQL for the probability that ordinary text looks as random as ``token``; null for a number or unknown encoding."""
    when_clauses = " ".join(
        f"WHEN {regex_full_match(token, encoding.pattern)} "
        f"THEN struct({literal(encoding.alphabet)} AS alphabet, {encoding.departure}D AS departure)"
        for encoding in ENCODINGS
    )
    probability = _noncentral_chi_squared_cdf(
        "tests.uniformity + pow(tests.runs, 2) + pow(tests.serial, 2)",
        freedom="(tests.cells + 1)",
        shift=f"(length({token}) * coding.departure)",
    )
    return let(
        f"IF(coding IS NULL, NULL, {let(probability, tests=randomness_statistics(token, 'coding.alphabet'))})",
        coding=f"CASE WHEN {regex_full_match(token, '[0-9]+')} THEN NULL {when_clauses} END",
    )


def _noncentral_chi_squared_cdf(value: str, freedom: str, shift: str) -> str:
    """Approximate the CDF with Abdel-Aty's cube-root transform and Bowling's logistic form of the normal CDF.

    ``freedom`` is the degrees of freedom, and ``shift`` is the noncentrality parameter.
    """
    variance = f"(2 * ({freedom} + 2 * {shift}) / (9 * pow({freedom} + {shift}, 2)))"
    z_score = (
        f"(cbrt(({value}) / ({freedom} + {shift})) - 1 + {variance}) / sqrt({variance})"
    )
    return let("1 / (1 + exp(-1.5976D * z - 0.07056D * pow(z, 3)))", z=z_score)


def _array_sum(values: str, element_name: str, term: str) -> str:
    return f"aggregate({values}, 0D, (subtotal, {element_name}) -> subtotal + {term})"
