"""Text rules of the engine, as Spark column expressions.

All of them run inside whole-stage code generation: no Python is involved.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Token separators: the ASCII white space of Java's \s, i.e. space, tab,
# line feed, vertical tab, form feed and carriage return.  Other Unicode
# spaces (such as the no-break space) are ordinary characters.
TOKEN_SEPARATOR = r"[ \t\n\x0B\f\r]"

# Characters deleted from every token: everything but the ASCII letters and
# the digits 1 to 9.  The digit 0 and all non-ASCII letters are deleted too.
STRIP_PATTERN = r"[^a-zA-Z1-9]"

# The default strip pattern, widened to keep the separators, so that a whole
# line can be stripped before it is split.
_STRIP_KEEP_SEPARATORS = r"[^a-zA-Z1-9 \t\n\x0B\f\r]"

# A line ends at CRLF, CR or LF; CRLF is a single break.
LINE_BREAK = r"\r\n|\r|\n"

# Header conventions of the plain-text books: body markers, the title tag and
# the key of books without a title.
START_MARKER = "*** START OF"
END_MARKER = "*** END OF"
TITLE_TAG = "Title:"
DEFAULT_TITLE = "UNKNOWN"


def normalize_title(title: Column) -> Column:
    """A title as book keys hold it: ASCII white space removed, lower-cased, punctuation and accents kept."""
    return F.lower(F.regexp_replace(title, TOKEN_SEPARATOR, ""))


def split_lines(content: Column) -> Column:
    """Array of the lines of ``content``, breaks removed.

    A break at the very end adds no empty last line; every other empty line
    is kept.  Null or empty content gives an empty array.
    """
    body = F.regexp_replace(content, r"(\r\n|\r|\n)\z", "")
    return F.when((content.isNull()) | (content == ""), F.array().cast("array<string>")).otherwise(
        F.split(body, LINE_BREAK, -1)
    )


def tokens_of(text: Column) -> Column:
    """Array of the non-empty raw tokens of ``text`` (split at ASCII white space)."""
    return F.array_remove(F.split(text, TOKEN_SEPARATOR, -1), "")


def normalize_token(token: Column, strip_pattern: str = STRIP_PATTERN) -> Column:
    """Delete the characters matched by ``strip_pattern``, then lower-case."""
    return F.lower(F.regexp_replace(token, strip_pattern, ""))


def terms_of(text: Column, strip_pattern: str = STRIP_PATTERN) -> Column:
    """Array of the normalised terms of ``text``, repeats kept, empty terms dropped.

    Equal to normalising every token of :func:`tokens_of`.  With the default
    pattern the whole text is stripped and lower-cased once before it is
    split, which saves one regular expression call per token; deleting
    characters never creates or removes a separator, so the terms are the same.
    """
    if strip_pattern == STRIP_PATTERN:
        kept = F.lower(F.regexp_replace(text, _STRIP_KEEP_SEPARATORS, ""))
        return F.array_remove(F.split(kept, TOKEN_SEPARATOR + "+", -1), "")
    return F.array_remove(F.transform(tokens_of(text), lambda t: normalize_token(t, strip_pattern)), "")
