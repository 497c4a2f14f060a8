"""Text cleaning expressions for headlines and patent fields."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters a patent field keeps: ASCII letters and digits, the whitespace
# set of Python's ``\s`` (tabs to carriage return, the four separator
# controls, next-line and every Unicode separator), and . , ; : ( ) -
PATENT_KEEP = r"[^a-zA-Z0-9\t-\r\x{1C}-\x{1F}\x{85}\p{Z}.,;:()\-]"

# Patent boilerplate removed from each cleaned field, applied one after the
# other and without word boundaries ("clai" followed by any number of "m").
PATENT_BOILERPLATE = (
    "preparation",
    "invention",
    "application",
    "method",
    "claim*",
    "following",
    "comprising",
    "thereof new",
    "comprises steps",
    "present relates",
    "utility model",
)

# Tokens of patent text: maximal runs of two or more word characters.
PATENT_TOKEN = r"[A-Za-z0-9_]{2,}"


def lowercase(col: Column) -> Column:
    """Full Unicode lower-casing."""
    return F.lower(col)


def strip_non_letters(col: Column) -> Column:
    """Delete everything but ASCII letters and the ASCII space."""
    return F.regexp_replace(col, r"[^a-zA-Z ]", "")


def drop_short_words(col: Column) -> Column:
    """Delete each word of one or two letters, keeping the spaces around it."""
    return F.regexp_replace(col, r"\b[a-zA-Z]{1,2}\b", "")


def clean_headline(raw_lower: Column) -> Column:
    """Headline text as used for features: letters and spaces, no short words."""
    return drop_short_words(strip_non_letters(raw_lower))


def clean_patent_field(col: Column) -> Column:
    """One patent field: null to '', keep the allowed characters, drop periods, lower-case."""
    kept = F.regexp_replace(F.coalesce(col.cast("string"), F.lit("")), PATENT_KEEP, "")
    return F.lower(F.regexp_replace(kept, r"\.", ""))


def remove_boilerplate(col: Column, patterns=PATENT_BOILERPLATE) -> Column:
    """Delete each boilerplate pattern in turn, each acting on the previous result."""
    return reduce(lambda acc, p: F.regexp_replace(acc, p, ""), patterns, col)


def patent_text(*fields: Column) -> Column:
    """Clean each field on its own, then join them with single spaces.

    Fields are cleaned before they are joined, so no boilerplate pattern
    spans two fields; null fields count as ''.
    """
    parts = [remove_boilerplate(clean_patent_field(c)) for c in fields]
    return F.concat_ws(" ", *parts)


def space_tokens(headline: Column) -> Column:
    """Split at every single space after removing trailing spaces.

    Leading and inner runs of spaces give empty tokens; a text of only
    spaces gives an empty list.
    """
    trimmed = F.rtrim(headline)
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, " ", -1)
    )


def word_tokens(text: Column) -> Column:
    """Maximal runs of two or more ASCII word characters, in order."""
    return F.regexp_extract_all(text, F.lit(PATENT_TOKEN), 0)


def adjacent_pairs(tokens: Column) -> Column:
    """'first second' for each adjacent pair of tokens, in order.

    Pairs are formed by zipping the list without its last token with the
    list without its first, so the token list is read twice per row rather
    than once per element.
    """
    n = F.size(tokens)
    return F.when(n < 2, F.array().cast("array<string>")).otherwise(
        F.zip_with(F.slice(tokens, 1, n - 1), F.slice(tokens, 2, n - 1),
                   lambda a, b: F.concat(a, F.lit(" "), b))
    )
