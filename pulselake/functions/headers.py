"""Normalize export headers into column names.

Normalization removes everything except ASCII letters, digits and whitespace, replaces each space with
an underscore and lowercases the result. Repeats are not collapsed, so ``A + B (km/hr)`` becomes
``a__b_kmhr``. Existing underscores are removed too, so it is not idempotent and must be applied only once.
"""

import re
import string

from pulselake.functions.sql import literal

_INVALID_CHARS_PATTERN = r"[^A-Za-z0-9\s]"
_BEFORE = string.ascii_uppercase + " "
_AFTER = string.ascii_lowercase + "_"


def normalize_header(header: str) -> str:
    """Return the column name for a header that is known at planning time."""
    return re.sub(_INVALID_CHARS_PATTERN, "", header).translate(
        str.maketrans(_BEFORE, _AFTER)
    )


def normalize_header_expr(header: str) -> str:
    """Build a SQL expression that normalizes headers stored as data. ``(?U)`` preserves Unicode whitespace."""
    cleaned = (
        f"regexp_replace({header}, {literal('(?U)' + _INVALID_CHARS_PATTERN)}, '')"
    )
    return f"translate({cleaned}, {literal(_BEFORE)}, {literal(_AFTER)})"
