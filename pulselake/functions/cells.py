"""SQL expressions that split CSV text into lines and cells and parse cell values."""

from pulselake.functions.sql import literal, string_literals, regex_full_match

# Cell values that are treated as null.
MISSING_TOKENS = ("", "NA", "N/A", "NaN", "nan", "null", "NULL")

# Possessive quantifiers keep matching linear and avoid stack overflows on very long lines.
_NUMBER_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
_CSV_CELL_PATTERN = r',("[^"]*+(?:""[^"]*+)*+"(?=,|\z)|[^,]*+)'

_BYTE_ORDER_MARK = literal("\N{BYTE ORDER MARK}")
_EXACT_INTEGER_LIMIT = 2**53


def split_lines(content: str) -> str:
    """Split file content into non-empty lines, stripping line endings and the BOM. Null gives an empty array."""
    text = f"if(startswith({content}, {_BYTE_ORDER_MARK}), substr({content}, 2), coalesce({content}, ''))"
    return rf"array_remove(split(replace({text}, '\r\n', '\n'), '\n'), '')"


def split_cells(line: str) -> str:
    """Split a line into unquoted, untrimmed cells. Only lines containing a quote take the slower regex path."""
    raw_cells = (
        f"regexp_extract_all(concat(',', {line}), {literal(_CSV_CELL_PATTERN)}, 1)"
    )
    unquoted = """if(raw LIKE '"%"', replace(substr(raw, 2, length(raw) - 2), '""', '"'), raw)"""
    return f"""if(contains({line}, '"'), transform({raw_cells}, raw -> {unquoted}), split({line}, ','))"""


def is_missing(cell: str) -> str:
    """Check whether a cell is null, empty or a missing-value token."""
    return f"({cell} IS NULL OR {cell} IN ({string_literals(MISSING_TOKENS)}))"


def parse_text(cell: str) -> str:
    """Return the cell text unchanged, or null if it is missing."""
    return f"if({is_missing(cell)}, NULL, {cell})"


def parse_number(cell: str) -> str:
    """Parse a cell as a finite double, or null. Stricter than a cast, which accepts ``' 1'`` and ``'1d'``."""
    return f"if({regex_full_match(cell, _NUMBER_PATTERN)}, {finite_or_null(f'double({cell})')}, NULL)"


def finite_or_null(value: str) -> str:
    """Replace NaN and infinity with null. Using modulo means ``value`` is evaluated only once."""
    return f"nanvl({value} % double('Infinity'), NULL)"


def exact_bigint_or_null(value: str) -> str:
    """Cast a double to bigint if it is an integer with magnitude below 2^53, otherwise return null."""
    return f"if(abs({value}) < {_EXACT_INTEGER_LIMIT} AND {value} % 1 = 0, bigint({value}), NULL)"
