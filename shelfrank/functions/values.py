"""Parsing and normalization of scalar values: prices, category ids, names derived from URLs, and labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number with optional sign, exponent and surrounding spaces. A plain cast would also accept "NaN" or "9f".
DECIMAL_PATTERN = r"\A *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"


def is_finite(number: Column) -> Column:
    """Check that a number is neither infinite nor NaN, which Spark orders above infinity."""
    return F.abs(number) < float("inf")


def is_price(raw: Column) -> Column:
    """Check whether a string is a finite decimal number. Zero and negative amounts are valid."""
    return raw.rlike(DECIMAL_PATTERN) & is_finite(raw.try_cast("double"))


def parse_price(raw: Column) -> Column:
    """Parse a price string as a double, or return null if it is not a finite decimal number."""
    return F.when(is_price(raw), raw.try_cast("double"))


def parse_category_id(value: Column) -> Column:
    """Parse an id from a variant containing a JSON integer or a string of digits; otherwise return null."""
    is_valid = F.to_json(value).rlike(r'\A(-?[0-9]+|"[0-9]+")\z')
    return F.when(is_valid, value.try_cast("string").try_cast("bigint"))


def extract_url_slug(url: Column) -> Column:
    """Return the category slug (the third-to-last '/'-separated segment), or null if there is none."""
    return F.try_element_at(F.split(url, "/"), F.lit(-3))


def title_case(text: Column) -> Column:
    """Capitalize each word. Unlike ``initcap``, this treats any non-letter as a word boundary."""
    segments = F.regexp_extract_all(text, F.lit(r"\p{L}+|\P{L}+"), 0)
    return F.array_join(
        F.transform(
            segments,
            lambda segment: F.when(
                segment.rlike(r"\p{L}"), F.initcap(segment)
            ).otherwise(segment),
        ),
        "",
    )


def category_name(url: Column) -> Column:
    """Derive a display name from a category URL: ``.../t-shirts/list/`` becomes ``T Shirts``."""
    return title_case(F.translate(extract_url_slug(url), "-", " "))


def normalize_label(label: Column) -> Column:
    """Trim and lowercase a brand or colour for comparison."""
    return F.lower(F.trim(label))
