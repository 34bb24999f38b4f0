"""String normalization and validation functions."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    collate,
    lit,
    regexp_like,
    replace,
    translate,
    upper,
)

# A well-formed email address: local part, @, host, and a top-level domain of two or more letters.
EMAIL_PATTERN = r"[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}"


def upper_case(text: Column | str) -> Column:
    """Convert to uppercase using full Unicode case mapping, regardless of the JVM locale."""
    return upper(collate(text, "UNICODE")).cast("string")


def hyphens_to_spaces(text: Column | str) -> Column:
    """Replace each ASCII hyphen with a space, preserving other dashes and whitespace."""
    return replace(text, lit("-"), lit(" "))


def is_valid_email(address: Column | str) -> Column:
    """Check for a full email match, allowing one trailing newline. Return false for null."""
    matches = regexp_like(address, lit(rf"\A{EMAIL_PATTERN}\n?\z"))
    return coalesce(matches, lit(False))


def normalize_email(address: Column | str) -> Column:
    """Trim surrounding whitespace and lowercase ASCII letters.

    Non-ASCII letters are unchanged because lowercasing would turn the Kelvin sign into a `k`.
    """
    stripped = btrim(address, lit(" \t\r\n"))
    return translate(stripped, string.ascii_uppercase, string.ascii_lowercase)
