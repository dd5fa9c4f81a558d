"""Parsers for API responses and landed files. Malformed JSON yields null instead of raising an error."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfrank.sources.schemas import PRODUCT_ID_JSON

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "flaw",
}


def parse_strict_json(text: Column, schema: str) -> Column:
    """Parse a string containing exactly one well-formed JSON value matching the schema; otherwise return null.

    On its own, ``from_json`` ignores trailing content and returns partial results for truncated input. Wrapping the
    text in an envelope object detects both cases, because the parser then never reaches the envelope's last field.
    """
    wrapped = F.concat(F.lit('{"found":['), text, F.lit('],"closed":true}'))
    return _evaluate_once(
        F.from_json(
            wrapped,
            f"found array<{schema}>, closed boolean, flaw string",
            _STRICT_JSON_OPTIONS,
        ),
        lambda envelope: F.when(
            envelope.flaw.isNull() & envelope.closed & (F.size(envelope.found) == 1),
            envelope.found[0],
        ),
    )


def parse_product_array(content: Column, product_schema: str) -> Column:
    """Parse a landed file into an array of products, or null unless it is a single well-formed JSON array.

    If an element does not match the schema, fall back to per-element parsing so that the other elements are kept.
    """
    return F.coalesce(
        parse_strict_json(content, f"array<{product_schema}>"),
        _parse_elements(parse_strict_json(content, "array<string>"), product_schema),
    )


def parse_raw_page(body: Column) -> Column:
    """Parse a product page into ``categoryName`` and ``products``, leaving each product as a raw JSON string."""
    return parse_strict_json(body, _page_type("string"))


def parse_page(body: Column, product_schema: str) -> Column:
    """Parse a product page into ``categoryName`` and ``products``. For an invalid page, ``products`` is null."""
    return F.coalesce(
        parse_strict_json(body, _page_type(product_schema)),
        _evaluate_once(
            parse_raw_page(body),
            lambda page: page.withField(
                "products", _parse_elements(page.products, product_schema)
            ),
        ),
    )


def page_length(body: Column) -> Column:
    """Return the number of products on a page, or null if the body is not a JSON object with a products array."""
    return F.array_size(parse_page(body, PRODUCT_ID_JSON).products)


def append_json_fields(raw_object: Column, fields: Column) -> Column:
    """Append a struct's fields to a JSON object string, leaving its existing fields unchanged."""
    existing_json = F.when(
        raw_object.rlike(r'^\{\s*"'),
        F.substr(raw_object, F.lit(2), F.length(raw_object) - 2),
    )
    new_json = F.substr(F.to_json(fields, {"ignoreNullFields": "false"}), F.lit(2))
    return F.concat(F.lit("{"), F.concat_ws(",", existing_json, new_json))


def _page_type(product_schema: str) -> str:
    return f"struct<categoryName: string, products: array<{product_schema}>>"


def _parse_elements(raw_elements: Column, element_schema: str) -> Column:
    return F.transform(raw_elements, lambda raw: F.from_json(raw, element_schema))


def _evaluate_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to an expensive ``expr``, evaluating ``expr`` once however often it is referenced."""
    return F.transform(F.array(expr), func)[0]
