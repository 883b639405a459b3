"""Near-duplicate text detection using SimHash and deletion-variant signatures.

If two fingerprints within Hamming distance k are split into k // 2 + 1 segments, some segment differs by at most
one bit. Each segment is indexed once per bit, with that bit as a wildcard, so such a pair shares a signature.
Candidate pairs are found by joining on signature, then verified against the full Hamming distance.

Fingerprints are deduplicated first. If too many still share a segment, its buckets are split by segmenting the
remaining unfixed bits in the same way, which does not lose any links. Each bucket emits only the links needed
to preserve connectivity.
"""

import re
from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from pulselake.functions.sql import aliased_columns, quoted, union_all, with_columns
from pulselake.llm.arrays import iter_group_pairs
from pulselake.llm.batches import (
    CHUNK_BYTES,
    Columns,
    map_groups,
    to_numpy_columns,
    apply_text_udf,
)
from pulselake.llm.columns import unique_column_name, with_struct_fields
from pulselake.llm.components import (
    LINK_SCHEMA,
    propagate_component_min,
    compute_star_links,
)
from pulselake.operators.lookup import skew_aware_join
from pulselake.sources.workspace import Store, materialize, scratch_tables

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
MAX_BUCKET_ROWS = 512

_SEED = 42
_WHITESPACE_OR_END = re.compile(rb"\s|\Z")
# ``pinned`` is the mask of a signature's fixed bits, and ``signature`` holds their values. A pair linked in a
# bucket must differ in the ``wildcard`` bit, which is 0 for the one variant that also matches identical segments.
_BUCKET_KEY = ["pinned", "signature", "wildcard"]


def add_fingerprints(
    docs_df: DataFrame, text_col: str = "text", shingle_size: int = SHINGLE_WORDS
) -> DataFrame:
    """Add ``fingerprint``, the text's 64-bit SimHash as a signed long.

    Text is tokenized on ASCII whitespace, with A-Z lowercased. A bit is set if it is set in more than half
    of the shingles' XXH64 hashes, including duplicates; ties resolve to 0. A text with fewer than
    ``shingle_size`` words forms a single shingle, and null or blank text has fingerprint 0.
    """

    def compute_fingerprints(texts: list[bytes]) -> Columns:
        return [[_compute_simhash(text, shingle_size) for text in texts]]

    return with_struct_fields(
        docs_df, apply_text_udf(compute_fingerprints, text_col, "fingerprint long")
    )


def find_near_duplicate_groups(
    docs_df: DataFrame,
    key_col: str = "doc_id",
    text_col: str = "text",
    shingle_size: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    max_bucket_rows: int = MAX_BUCKET_ROWS,
) -> DataFrame:
    """Return ``doc_id`` (the key), ``text_hash``, ``fingerprint``, ``component_id`` and ``kept`` for each row.

    Rows are linked if their fingerprints differ in at most ``max_distance`` bits, so all blank texts form one group.
    ``component_id`` is the minimum key in the connected component, and is null only if all its keys are null.
    ``kept`` flags the row with that key, breaking ties by lowest ``text_hash``. ``max_bucket_rows`` does not
    affect the result.
    """
    df = docs_df.selectExpr(
        f"{quoted(key_col)} AS doc_id", f"{quoted(text_col)} AS text"
    )
    df = with_columns(
        add_fingerprints(df, "text", shingle_size), text_hash="xxhash64(text)"
    )
    sort_key = "struct(doc_id IS NULL AS keyless, doc_id, text_hash)"
    with scratch_tables(docs_df.sparkSession) as store:
        df = store(df.selectExpr("doc_id", "text_hash", "fingerprint AS node"))
        nodes_df = store(
            df.groupBy("node").agg(*aliased_columns(leader=f"min({sort_key})"))
        )
        links_df = build_fingerprint_links(
            nodes_df, max_distance, max_bucket_rows, store
        )
        groups_df = skew_aware_join(
            df, propagate_component_min(nodes_df, links_df, "leader", store), ["node"]
        )
        output_cols = aliased_columns(
            fingerprint="node",
            component_id="leader.doc_id",
            kept=f"{sort_key} = leader",
        )
        return materialize(
            groups_df.select("doc_id", "text_hash", *output_cols), "simhash-groups"
        )


def drop_near_duplicates(
    docs_df: DataFrame,
    key_col: str = "doc_id",
    text_col: str = "text",
    shingle_size: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one unmodified row per ``find_near_duplicate_groups`` group, even if it has exact duplicates."""
    join_key_col = unique_column_name(docs_df, "identity")
    row_number_col = unique_column_name(docs_df, "copy")
    groups_df = find_near_duplicate_groups(
        docs_df, key_col, text_col, shingle_size, max_distance
    )
    canonical_keys_df = groups_df.filter("kept").selectExpr(
        f"struct(doc_id, text_hash) AS {join_key_col}"
    )
    df = with_columns(
        docs_df,
        **{
            join_key_col: f"struct({quoted(key_col)} AS doc_id, xxhash64({quoted(text_col)}) AS text_hash)"
        },
    )
    order_by = ", ".join(
        f"CAST({quoted(name)} AS STRING)"
        for name in docs_df.columns
        if name != text_col
    )
    df = with_columns(
        df,
        **{
            row_number_col: f"row_number() OVER (PARTITION BY {join_key_col} ORDER BY {order_by})"
        },
    )
    return (
        df.filter(f"{row_number_col} = 1")
        .join(canonical_keys_df, join_key_col, "left_semi")
        .drop(join_key_col, row_number_col)
    )


def build_fingerprint_links(
    nodes_df: DataFrame, max_distance: int, max_bucket_rows: int, store: Store
) -> DataFrame:
    """Link the distinct fingerprints in ``node``, giving the same components as all pairs within ``max_distance``.

    A signature matches only two values of its segment, so counting those values detects oversized buckets
    without shuffling the variants. A bucket holds at most ``max_bucket_rows`` fingerprints for each of the two.
    """
    if not 0 <= max_distance <= 15:
        raise ValueError("max_distance must be from 0 to 15")
    num_segments = max_distance // 2 + 1
    verify = partial(_verify_candidates, max_distance)
    link_dfs = []
    pending_df = nodes_df.selectExpr("0L AS pinned", "node")
    while True:
        segments_df = _split_into_segments(pending_df, num_segments)
        hot_segments_df = (
            segments_df.groupBy(
                "pinned", "segment", *aliased_columns(node="node & pinned")
            )
            .count()
            .filter(f"count > {max_bucket_rows}")
        )
        hot_buckets_df = store(
            _explode_wildcard_variants(hot_segments_df)
            .filter(f"bit_count(~pinned) > {2 * num_segments}")
            .select(*_BUCKET_KEY)
        )
        variants_df = _explode_wildcard_variants(segments_df)
        if hot_buckets_df.isEmpty():
            return union_all(
                [*link_dfs, map_groups(variants_df, _BUCKET_KEY, verify, LINK_SCHEMA)]
            )
        link_dfs.append(
            store(
                map_groups(
                    variants_df.join(hot_buckets_df, _BUCKET_KEY, "left_anti"),
                    _BUCKET_KEY,
                    verify,
                    LINK_SCHEMA,
                )
            )
        )
        pending_df = store(
            variants_df.join(hot_buckets_df, _BUCKET_KEY, "left_semi")
            .select("pinned", "node")
            .distinct()
        )


def _compute_simhash(text: bytes, shingle_size: int) -> int:
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    for shingles in _iter_shingles(text, shingle_size):
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8"
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        num_shingles += len(hashes)
    return int(np.packbits(2 * bit_counts > num_shingles).view("<i8")[0])


def _iter_shingles(text: bytes, shingle_size: int) -> Iterator[Iterator[bytes]]:
    """Yield a text's shingles in chunks to avoid holding all the words of a long text in memory."""
    words, start, has_full_shingle = [], 0, False
    while start < len(text):
        stop = _WHITESPACE_OR_END.search(text, start + CHUNK_BYTES).end()
        words += text[start:stop].lower().split()
        start = stop
        if len(words) >= shingle_size:
            yield map(
                b" ".join,
                zip(*(words[offset:] for offset in range(shingle_size)), strict=False),
            )
            words, has_full_shingle = words[len(words) - shingle_size + 1 :], True
    if words and not has_full_shingle:
        yield iter([b" ".join(words)])


def _split_into_segments(nodes_df: DataFrame, num_segments: int) -> DataFrame:
    """Split the unfixed bits evenly, emitting one row per ``segment`` bitmask and adding its bits to ``pinned``."""
    higher_unfixed_bits = "bit_count(shiftrightunsigned(~pinned, at)) - 1"
    is_in_segment = f"bit_get(pinned, at) = 0 AND ({higher_unfixed_bits}) * {num_segments} DIV bit_count(~pinned) = part"
    mask_expr = f"aggregate(sequence(0, 63), 0L, (mask, at) -> IF({is_in_segment}, mask | shiftleft(1L, at), mask))"
    segments_df = with_columns(
        nodes_df,
        segment=f"explode(transform(sequence(0, {num_segments - 1}), part -> {mask_expr}))",
    )
    return with_columns(segments_df, pinned="pinned | segment")


def _explode_wildcard_variants(segments_df: DataFrame) -> DataFrame:
    """Emit a bucket key and node for every single-bit wildcard variant of each segment."""
    bits_df = with_columns(segments_df, at="explode(sequence(0, 63))").filter(
        "bit_get(segment, at) = 1"
    )
    bit_mask = "shiftleft(1L, at)"
    is_lowest_bit = "shiftleft(shiftrightunsigned(segment, at), at) = segment"
    bucket_cols = aliased_columns(
        pinned=f"pinned ^ {bit_mask}",
        signature=f"node & (pinned ^ {bit_mask})",
        wildcard=f"IF({is_lowest_bit}, 0L, {bit_mask})",
    )
    return bits_df.select(*bucket_cols, "node")


def _verify_candidates(
    max_distance: int, batch: pa.RecordBatch, bounds: np.ndarray
) -> Iterator[Columns]:
    nodes, wildcards = to_numpy_columns(batch, "node", "wildcard")
    links = [np.empty((2, 0), np.int64)]
    for left, right in iter_group_pairs(bounds):
        diff_bits = nodes[left] ^ nodes[right]
        is_match = np.bitwise_count(diff_bits.view(np.uint64)) <= max_distance
        is_match &= diff_bits & wildcards[left] == wildcards[left]
        links.append((nodes[left[is_match]], nodes[right[is_match]]))
    yield compute_star_links(*np.concatenate(links, axis=1))
