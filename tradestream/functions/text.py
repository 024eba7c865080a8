"""Column helpers for news article text, headlines and URLs."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F


def article_text() -> Column:
    """Concatenate the ``headline`` and ``summary`` columns, treating nulls as empty strings."""
    headline, summary = (
        F.coalesce(name, F.lit("")) for name in ("headline", "summary")
    )
    return F.concat(headline, F.lit(". "), summary)


def words(text: Column) -> Column:
    """Tokenize text into runs of ASCII letters and apostrophes, preserving case."""
    return F.regexp_extract_all(text, F.lit("[A-Za-z']+"), 0)


def lowercase_tokens(tokens: Column) -> Column:
    """Lowercase each token. Tokenize first, as some non-ASCII letters lowercase to ASCII."""
    return F.transform(tokens, lambda token: F.lower(token))


def count_occurrences(text: Column, character: str) -> Column:
    """Count the occurrences of an ASCII character."""
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(character)))


def has_text(value: Column) -> Column:
    """Return whether a string is neither null nor empty. The result is never null."""
    return value.isNotNull() & (value != "")


def base_url(url: Column) -> Column:
    """Strip the query string and fragment from a URL."""
    return F.substring_index(F.substring_index(url, "?", 1), "#", 1)


def normalise_headline(headline: Column) -> Column:
    """Lowercase a headline's ASCII letters, then collapse and trim whitespace."""
    lowercased = F.translate(headline, string.ascii_uppercase, string.ascii_lowercase)
    return F.trim(F.regexp_replace(lowercased, r"[ \t\r\n]+", " "))
