"""Column expressions: JSON field reads, checked casts, token text and audit values.

Every function here returns a native Spark `Column`, so it runs inside whole-stage
code generation or the JVM expression evaluator, never in Python.
"""

from pagesync.functions.audit import load_time, resolve_actor
from pagesync.functions.casts import (
    is_calendar_date,
    is_decimal_text,
    is_integer_text,
    to_amount,
    to_day,
    to_number,
)
from pagesync.functions.json import json_scalar, json_single_match, variant_text
from pagesync.functions.text import (
    concat_text,
    decode_body,
    extract_token,
    text_prefix,
    utf8_bytes,
)

__all__ = [
    "concat_text", "decode_body", "extract_token", "is_calendar_date", "is_decimal_text",
    "is_integer_text", "json_scalar", "json_single_match", "load_time", "resolve_actor",
    "text_prefix", "to_amount", "to_day", "to_number", "utf8_bytes", "variant_text",
]
