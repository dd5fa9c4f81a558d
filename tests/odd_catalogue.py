"""A small catalogue of edge-case test data.

All data is synthetic, including the deliberately malformed responses, files and prices.
"""

import json
import math
from datetime import date, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfrank.sources.schemas import TABLE_SCHEMAS

BIG_ID = 2**40 + 7
NAMES = [
    "Black leather boots",
    "black LEATHER boots",
    "Black leather boots",
    "Red running shoes",
    "running shorts, running socks",
    "red t-shirt",
    None,
    "",
    "   ",
    "the and of",
    "under_score dress",
    "Crêpe dress\twith\nruffles",
    "黒いかばん 👜",
    "Tom &amp; Jo's 3 pack socks",
    "void",
    "black " + " ".join(f"word{i}" for i in range(300)),
]
PRICES = [
    "9.50",
    " 12 ",
    "-3",
    "0",
    "1e2",
    "+.5",
    None,
    "",
    "N/A",
    "NaN",
    "Infinity",
    "1e999",
    "$9.50",
    "9,50",
    "9f",
    "7.",
]
QUERIES = [
    "black boots",
    "Boots!",
    "boots  BLACK",
    "red shoes shoes",
    "t-shirt",
    "under_score",
    "crêpe dress",
    "the",
    "?!",
    "",
    None,
    "absent",
    "botos",
    "void",
    "black dress " + " ".join(f"word{i}" for i in range(50)),
]


def at(hours: float) -> datetime:
    return datetime(2024, 3, 1) + timedelta(hours=hours)


def product(
    product_id: int | None,
    name: str | None = "Plain tee",
    value: object = 5,
    **extra_fields,
) -> dict:
    """Build a product payload in the API response format."""
    return {
        "id": product_id,
        "name": name,
        "price": {"current": {"value": value}},
        "brandName": "Acme",
        **extra_fields,
    }


def page(first_id: int, length: int) -> str:
    products = [
        product(first_id + i, NAMES[i % 15], PRICES[i % len(PRICES)])
        for i in range(length)
    ]
    return json.dumps({"categoryName": f"From {first_id}", "products": products})


def make_category_tree(*brands: list[tuple]) -> str:
    """Build category tree JSON from one list of ``(id, url)`` links per brand."""
    children = (
        [{"link": {"categoryId": key, "webUrl": url}} for key, url in brand]
        for brand in brands
    )
    return json.dumps({"brands": [{"children": links} for links in children]})


def make_landed_record(
    record_id: int,
    day: int,
    product_id: int | None,
    name: str | None,
    value: str | None,
    category=1,
) -> tuple:
    """Build a landed record whose folder date is ``day`` in March 2024. Higher record IDs arrive later."""
    price = {"current": {"value": value, "text": None}, "currency": "USD"}
    metadata = (record_id, date(2024, 3, day), "products.json", at(record_id // 2))
    return (
        *metadata,
        product_id,
        name,
        price,
        " Black ",
        "ACME",
        category,
        "Tops",
        None,
        "[]",
    )


def _make_category_trees() -> list[tuple]:
    url = "https://shop.example/{}/list/".format
    sparse_tree = {
        "brands": [
            None,
            {},
            {"children": None},
            {"children": [None, {}, {"link": None}, {"link": {}}]},
        ]
    }
    bodies = [
        make_category_tree(
            [
                (1, url("old")),
                ("2", url("men's-3d-T-SHIRTS")),
                (BIG_ID, url("été-crêpe")),
            ],
            [],
            [(1, url("tops"))],
        ),
        make_category_tree(
            [
                (3, url("first")),
                (3, "a/b"),
                (4, None),
                (20, "//"),
                ("007", url("padded")),
            ]
        ),
        make_category_tree(
            [
                (None, url("a")),
                ("", url("b")),
                ("sale", url("c")),
                ("-5", url("d")),
                (" 6", url("e")),
            ]
        ),
        json.dumps(sparse_tree, indent=2),
        None,
        "",
        "<html>Bad gateway</html>",
        '{"message": "quota"}',
        "[]",
        '{"brands": null}',
        make_category_tree([(30, url("cut-off")), (31, url("cut-off"))])[:-20],
        make_category_tree([(32, url("trailing"))]) + " and more",
    ]
    late_and_tied_rows = [
        (90, at(-5), make_category_tree([(1, url("late"))])),
        (91, at(0), make_category_tree([(2, url("tied"))])),
    ]
    return [(i, at(i), body) for i, body in enumerate(bodies)] + late_and_tied_rows


def _make_categories() -> list[tuple]:
    cursors = {
        1: (False, 0),
        2: (False, None),
        3: (False, 0),
        4: (False, 48),
        5: (None, 0),
        6: (True, None),
    }
    cursors |= {7: (False, 13), 8: (False, 0), 9: (False, 0), BIG_ID: (False, 0)}
    return [
        (key, f"https://shop.example/c{key}/list/", f"C{key}", *cursor)
        for key, cursor in cursors.items()
    ]


def _make_product_pages() -> list[tuple]:
    edge_cases = [
        None,
        {},
        product(None),
        product(1),
        product(900, 'say "hi"\n', 1e-7, categoryId=99),
        product(900, "again"),
    ]
    edge_cases.append(
        product(
            901,
            facetGroupings=[{"values": ["é", 1.5, None]}],
            isSellingFast=True,
            colour=" ",
        )
    )
    responses = [
        # The category completes after three pages; a fourth page lies past the end.
        (1, 0, page(100, 48)),
        (1, 48, page(140, 48)),
        (1, 96, page(200, 10)),
        (1, 106, page(220, 1)),
        # An oversized page, then two failures followed by an empty page.
        (2, 0, page(100, 50)),
        (2, 48, page(300, 2)),
        (2, 50, "<html>"),
        (2, 50, None),
        (2, 50, page(310, 0)),
        # More pages than two runs can fetch.
        *((3, 48 * i, page(400 + 40 * i, 48)) for i in range(12)),
        # Pages that no cursor points to, and each kind of failed response.
        (4, 0, page(1, 48)),
        (4, 48, '{"message": "quota"}'),
        (5, 0, page(1, 3)),
        (7, 0, page(1, 3)),
        (8, 0, page(950, 5)[:-30]),
        (8, 0, '{"products": null}'),
        (8, 0, "[]"),
        (9, 0, ""),
        (9, 0, '{"products": []} x'),
        # Edge-case products in multiline JSON, and a second response to the same request.
        (BIG_ID, 0, json.dumps({"products": edge_cases}, indent=2)),
        (BIG_ID, 0, page(970, 2)),
    ]
    rows = [
        (i, key, offset, at(i), [200, 429, None][i % 3], body)
        for i, (key, offset, body) in enumerate(responses)
    ]
    return rows + rows[:7] + rows[:1] * 10


def _make_landed_files() -> list[tuple]:
    price_cases = [
        product(500 + i, NAMES[i], value, categoryId=1)
        for i, value in enumerate(PRICES)
    ]
    duplicates = [
        product(520, "invalid", "N/A"),
        product(520, "first"),
        product(520, "second"),
        product(1, "stored"),
    ]
    contents = [
        json.dumps([product(500, "in an older folder"), product(530)]),
        json.dumps(price_cases),
        json.dumps(price_cases),
        json.dumps([*duplicates, None, {}, product(None), {"id": 521}], indent=2),
        "[]",
        " [ ] ",
        "",
        "  ",
        "null",
        json.dumps(product(540)),
        json.dumps([product(541), product(542)])[:-25],
        json.dumps([product(543)]) * 2,
        "[{'id': 544}]",
    ]
    return [
        (i, date(2024, 3, min(i + 1, 2)), "a.json", content)
        for i, content in enumerate(contents)
    ]


def _make_landed_products() -> list[tuple]:
    rows = [
        make_landed_record(i, 1, 600 + i, NAMES[i], value)
        for i, value in enumerate(PRICES)
    ]
    rows += [
        make_landed_record(20, 1, None, "no id", "5", category=50),
        make_landed_record(21, 2, 620, "invalid first", "N/A"),
        make_landed_record(22, 3, 620, None, "5"),
        make_landed_record(23, 2, 620, "late", "6"),
        # Name and price updates for existing products.
        make_landed_record(24, 1, 1, "Brown boots", "5"),
        make_landed_record(25, 2, 1, "Brown boots", "5.0"),
        make_landed_record(26, 4, 1, "Tan boots", "7"),
        make_landed_record(27, 3, 1, "late name", "8"),
        make_landed_record(28, 5, 2, "boots leather black", "1.004"),
        make_landed_record(29, 5, 4, None, "3"),
        make_landed_record(30, 5, 7, "Named at last", "3"),
        make_landed_record(31, 6, None, None, None),
        make_landed_record(32, 5, BIG_ID, "Red boots", "2"),
        # Each product belongs to two consecutive categories, linking them into a chain.
        *(
            make_landed_record(
                40 + i, 5, 700 + i // 2, "chained", "1", 60 - (i + 1) // 2
            )
            for i in range(10)
        ),
    ]
    missing_price_rows = [
        (*make_landed_record(60 + i, 2, 630, "x", "1")[:6], price, *rows[0][7:])
        for i, price in enumerate([None, {}])
    ]
    return rows + missing_price_rows + rows[5:20] + rows[20:21] * 15


def _make_products() -> list[tuple]:
    colours = ["Black", " black ", None, "", "RED"]
    brands = ["Acme", " ACME ", None, "Émé"]
    prices = [10.0, 1.0, 0.0, math.nan, 25.0, math.inf, 10.0]
    return [
        (
            i + 1,
            name,
            prices[i % 7],
            colours[i % 5],
            brands[i % 4],
            [1, 1, 77][i % 3],
            [True, None, False][i % 3],
            None,
        )
        for i, name in enumerate(NAMES + NAMES[:1] * 14)
    ]


def _make_search_requests() -> list[tuple]:
    requests = [(text, model, None) for text in QUERIES for model in ("bm25", "BERT")]
    requests += [
        ("black boots", model, top_n)
        for model in ("bm25", "BERT")
        for top_n in (-1, 0, 1, 5_000, 2**31 - 1)
    ]
    requests += [("black boots", model, 3) for model in ("BM25", "bert", "", None)]
    rows = [(i, at(i * 37 % 100), *request) for i, request in enumerate(requests)]
    return rows + rows[:1] * 20


def _make_random_vectors(count: int, dimensions: int) -> list[list[float]]:
    return np.random.default_rng(count).normal(size=(count, dimensions)).tolist()


def _make_embeddings() -> list[tuple]:
    valid_vectors = (
        _make_random_vectors(8, 4)
        + [[1.0, 2.0, 3.0, 4.0]] * 13
        + [[2.0, 4.0, 6.0, 8.0], [0.0] * 4]
        + _make_random_vectors(3, 2)
        + [[1.0]]
    )
    return list(
        enumerate(
            [
                *valid_vectors,
                None,
                [],
                [1.0, None, 0.0, 0.0],
                [math.nan] * 4,
                [math.inf, 0.0, 0.0, 0.0],
            ]
        )
    )


def make_edge_case_tables() -> dict[str, list[tuple]]:
    tokens = "black leather boots red running shoes socks t shirt dress the tan brown".split()
    filters = [(None, None), (" BLACK", None), (None, 10.0), ("red", 30.0), ("", None)]
    return {
        "category_trees": _make_category_trees(),
        "categories": _make_categories(),
        "product_pages": _make_product_pages(),
        "landed_files": _make_landed_files(),
        "landed_products": _make_landed_products(),
        "products": _make_products(),
        "search_requests": _make_search_requests(),
        "relevance_labels": [
            (i, i % 17, i * i % 33, [0, 1, 2, 3, None][i % 5] if i % 17 else 0)
            for i in range(700)
        ],
        "search_queries": [
            (i, text, *filters[i % 5]) for i, text in enumerate(QUERIES)
        ],
        "stop_words": [
            (word,) for word in ("the", "and", "of", "with", "t", "s", "don't")
        ],
        "token_vectors": [
            *zip(tokens, _make_random_vectors(len(tokens), 32)),
            ("void", [0.0] * 32),
        ],
        "documents": list(enumerate(NAMES * 2)),
        "benchmark": list(enumerate(QUERIES)),
        "embeddings": _make_embeddings(),
    }


def write_table(path: Path, table_name: str, rows: list[tuple]) -> None:
    """Write rows to a single Parquet file using the input table's declared schema. Requires an active SparkSession."""
    schema = to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[table_name]))
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def write_tables(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write all input tables to ``output_dir``. Any table missing from ``tables`` is written empty."""
    for table_name in TABLE_SCHEMAS:
        write_table(
            output_dir / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(output_dir)
