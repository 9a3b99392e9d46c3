"""Text trimming, matching and normalization."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    col,
    lit,
    lower,
    regexp_replace,
    replace,
    split,
    translate,
    trim,
)

WHITESPACE = " \t\r\n"
_WHITESPACE_PATTERN = r"[ \t\r\n]+"

# Maps each accented lowercase Latin letter to the ASCII base letter of its NFD decomposition.
_UNACCENTED_LETTERS = {
    letter: base
    for letter in map(chr, [*range(0x00C0, 0x0250), *range(0x1E00, 0x1F00)])
    if (base := unicodedata.normalize("NFD", letter)[0]).isascii() and base.islower()
}


def as_column(column: Column | str) -> Column:
    return col(column) if isinstance(column, str) else column


def trimmed(text: Column | str) -> Column:
    return btrim(text, lit(WHITESPACE))


def normalize_whitespace(text: Column | str) -> Column:
    """Trim the text and collapse each run of whitespace to a single space."""
    return trim(regexp_replace(text, _WHITESPACE_PATTERN, " "))


def fits(text: Column | str, pattern: str) -> Column:
    """Check whether the entire text matches a regular expression."""
    return as_column(text).rlike(rf"\A(?:{pattern})\z")


def replaced(text: Column | str, old: str, new: str) -> Column:
    return replace(text, lit(old), lit(new))


def remove_chars(text: Column | str, characters: str) -> Column:
    # A few byte-wise replacements are several times faster than one `translate`.
    for character in characters:
        text = replaced(text, character, "")
    return text


def lines(text: Column | str) -> Column:
    """Split the text into lines on LF or CRLF."""
    return split(replaced(text, "\r\n", "\n"), "\n")


def words(text: Column | str) -> Column:
    return split(trimmed(text), _WHITESPACE_PATTERN)


def loose_label(text: Column | str) -> Column:
    """Normalize a label's case and whitespace for use as a matching key."""
    return lower(normalize_whitespace(text))


def slug(text: Column | str) -> Column:
    """Convert a label to an ASCII slug: 'Río Gallegos (Sur)' -> 'rio_gallegos_sur_'."""
    without_marks = regexp_replace(lower(text), r"\p{M}", "")
    unaccented = translate(
        without_marks,
        "".join(_UNACCENTED_LETTERS),
        "".join(_UNACCENTED_LETTERS.values()),
    )
    return regexp_replace(unaccented, "[^a-z0-9]+", "_")
