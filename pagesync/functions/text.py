"""Text helpers: token extraction, prefixes, concatenation and body decoding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The token reply is matched as text, not parsed: group 1 of the first match of this
# pattern, case-sensitive, with no white space allowed around the colon.
TOKEN_PATTERN = r'"access_token":"([^"]+)"'
# Only this many leading characters of a reply are searched.
TOKEN_SEARCH_CHARS = 4000


def text_prefix(c: Column, n: int = TOKEN_SEARCH_CHARS) -> Column:
    """The first `n` characters of a text column."""
    return F.substring(c, 1, n)


def extract_token(body: Column) -> Column:
    """Access token of a token-endpoint reply, or NULL when there is none."""
    return F.nullif(
        F.regexp_extract(text_prefix(body), TOKEN_PATTERN, 1), F.lit("")
    )


def utf8_bytes(c: Column) -> Column:
    return F.octet_length(c)


def concat_text(*cols: Column) -> Column:
    """Concatenate, treating NULL as empty text; all-empty gives NULL."""
    return F.nullif(F.concat_ws("", *cols), F.lit(""))


def decode_body(body: Column) -> Column:
    """Whole response bytes as UTF-8 text; NULL for NULL or invalid UTF-8 (nothing replaced)."""
    return F.when(F.is_valid_utf8(body), body.cast("string"))
