"""Parsing rules as Spark column expressions.

Every rule here is a pure expression, so it runs inside whole-stage code
generation next to the scan; nothing crosses into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT32_MIN = -2147483648
INT32_MAX = 2147483647

# An integer record: optional sign, then ASCII digits, nothing else.  \z is the
# absolute end of input, so a trailing line end does not slip through.
INT_PATTERN = r"^[+-]?[0-9]+\z"

# Whitespace for token counting: space, tab, LF, VT, FF, CR.  No-break and other
# Unicode spaces are word characters.
WS_CLASS = r"[ \t\n\x0B\f\r]"
TOKEN_PATTERN = r"[^ \t\n\x0B\f\r]+"
LEADING_WS_TOKEN = r"^[ \t\n\x0B\f\r]+[^ \t\n\x0B\f\r]"

# Line ends: CRLF, CR or LF.
LINE_END = "\r\n|\r|\n"

# Record delimiter of integer record files: a comma followed by LF.
RECORD_DELIMITER = ",\n"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int32_value(text: str | Column) -> Column:
    """The text as a 64-bit integer when it is a valid 32-bit integer, else NULL.

    Valid means an optional sign and ASCII digits only ('+12', '007' and '-0'
    are valid; ' 12', '1.5' and '' are not), within the signed 32-bit range.
    Once the pattern has matched, a 32-bit ``try_cast`` is exact: it yields
    NULL only on overflow.  The value is widened so later arithmetic never
    wraps.
    """
    t = _col(text)
    return F.when(t.rlike(INT_PATTERN), t.try_cast("int")).cast("bigint")


def pair_fields(line: str | Column) -> tuple[Column, Column, Column]:
    """Split a ``key,value`` line.

    The line loses its trailing commas and is split at every comma; it needs
    at least two fields.  Field 1 is the key and field 2 the value; further
    fields are ignored.  Nothing is trimmed, unquoted or case-folded.
    Returns (is_pair, key, value); key and value are NULL when not a pair.
    """
    stripped = F.rtrim(_col(line), F.lit(","))
    is_pair = F.instr(stripped, ",") > 0
    key = F.when(is_pair, F.substring_index(stripped, ",", 1))
    value = F.when(is_pair, F.substring_index(F.substring_index(stripped, ",", 2), ",", -1))
    return is_pair, key, value


def split_records(body: str | Column, delimiter: str = RECORD_DELIMITER) -> Column:
    """Records of a body: the pieces ending in the delimiter, plus a nonempty rest.

    A NULL body gives NULL (no records); an empty body gives an empty array.
    """
    quoted = _regex_quote(delimiter)
    return _split_ended(_col(body), quoted, f"({quoted})\\z")


def split_lines(body: str | Column) -> Column:
    """Lines of a text body; a line ends at LF, CR or CRLF.

    A last line without an end counts, an end at the very end adds no empty
    line, and blank lines are kept.  NULL stays NULL; '' gives no lines.
    """
    return _split_ended(_col(body), LINE_END, f"({LINE_END})\\z")


def _split_ended(body: Column, separator: str, final_separator: str) -> Column:
    """Split on ``separator`` after removing one separator at the very end."""
    parts = F.split(F.regexp_replace(body, final_separator, ""), separator, -1)
    return F.when(body == "", F.array().cast("array<string>")).otherwise(parts)


def _regex_quote(literal: str) -> str:
    special = set(r".^$*+?()[]{}|\\")
    return "".join("\\" + ch if ch in special else ch for ch in literal)


def token_count(line: str | Column) -> Column:
    """Whitespace token count of a line, as 32-bit integer.

    1 for an empty line; otherwise the number of maximal runs of
    non-whitespace characters, plus 1 when the line starts with whitespace
    that is followed by a token (a split on whitespace yields a leading empty
    field then).  A line of whitespace only has 0 tokens.
    """
    ln = _col(line)
    runs = F.regexp_count(ln, F.lit(TOKEN_PATTERN))
    lead = F.when(ln.rlike(LEADING_WS_TOKEN), 1).otherwise(0)
    return F.when(ln == "", F.lit(1)).otherwise(runs + lead).cast("int")


def tokens_of(line: str | Column) -> Column:
    """The tokens of a line: maximal runs of non-whitespace characters."""
    return F.regexp_extract_all(_col(line), F.lit(f"({TOKEN_PATTERN})"), 1)
