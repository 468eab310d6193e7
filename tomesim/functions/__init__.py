"""Column-level building blocks shared by the operators."""

from tomesim.functions.text import (
    DEFAULT_TITLE,
    END_MARKER,
    LINE_BREAK,
    START_MARKER,
    STRIP_PATTERN,
    TITLE_TAG,
    TOKEN_SEPARATOR,
    normalize_token,
    split_lines,
    terms_of,
    tokens_of,
)
from tomesim.functions.numeric import DISTANCE_DIGITS, round_distance

__all__ = [
    "DEFAULT_TITLE",
    "DISTANCE_DIGITS",
    "END_MARKER",
    "LINE_BREAK",
    "START_MARKER",
    "STRIP_PATTERN",
    "TITLE_TAG",
    "TOKEN_SEPARATOR",
    "normalize_token",
    "round_distance",
    "split_lines",
    "terms_of",
    "tokens_of",
]
