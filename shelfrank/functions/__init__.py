"""Column expressions shared by the operators."""

from shelfrank.functions.text import (
    SHOP_MARKER,
    dictionary_pattern,
    dictionary_terms,
    java_trim,
    regex_terms,
    strip_marker,
    utf16_length,
)
from shelfrank.functions.numbers import java_double_string, strict_int

__all__ = [
    "SHOP_MARKER",
    "dictionary_pattern",
    "dictionary_terms",
    "java_trim",
    "regex_terms",
    "strip_marker",
    "utf16_length",
    "java_double_string",
    "strict_int",
]
