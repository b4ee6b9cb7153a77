"""Text cleansing and match key functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    lit,
    nullif,
    regexp_replace,
    translate,
    trim,
    upper,
    when,
)

# The silver layer's placeholder for null text, and the source sentinel for an invalid region.
NOT_AVAILABLE = "NA"
BAD_REGION = "IncorrectRegion"


def or_not_available(text: Column) -> Column:
    return coalesce(text, lit(NOT_AVAILABLE))


def clean_region(region: Column) -> Column:
    """Replace null regions and the `BAD_REGION` sentinel with 'NA'."""
    return or_not_available(nullif(region, lit(BAD_REGION)))


def normalize_phone(phone: Column) -> Column:
    """Replace each dot and space with a hyphen, and null phone numbers with 'NA'."""
    return or_not_available(translate(phone, ". ", "--"))


def full_name(first: Column, last: Column) -> Column:
    """Join the first and last name with a space, treating nulls as empty strings."""
    return concat_ws("", first, lit(" "), last)


def country_match_key(name: Column | str) -> Column:
    """Return a case-insensitive country match key. Whitespace and accents are significant."""
    return upper(name)


def phone_match_key(phone: Column) -> Column:
    """Return the digits of a phone number, or null if it has no nonzero digit."""
    digits = regexp_replace(phone, "[^0-9]", "")
    return when(digits.rlike("[1-9]"), digits)


def name_match_key(name: Column) -> Column:
    """Return the trimmed, uppercased name, or null if the result is empty."""
    return nullif(upper(trim(name)), lit(""))
