"""Tests for product list pagination, using synthetic API responses."""

import random

import pytest

from shelfrank.operators import paging
from shelfrank.operators.catch_up import crawl_until_done
from shelfrank.operators.categories import get_pending_cursors
from shelfrank.plans import crawl_sql
from shelfrank.plans.inputs import Inputs
from shelfrank.sources.schemas import TABLE_SCHEMAS
from tests.comparison import assert_equals_sql
from tests.odd_catalogue import at, page, write_tables


def test_crawl_stops_on_partial_page_failure_or_page_limit(spark):
    page_lengths = {1: [48, 48, 10, 48], 2: [48, None, 48], 3: [48] * 6, 4: [0], 5: []}
    responses = [
        (
            100 * category_id + i,
            category_id,
            48 * i,
            at(0),
            200,
            "<html>" if length is None else page(1, length),
        )
        for category_id, lengths in page_lengths.items()
        for i, length in enumerate(lengths)
    ]
    cursors = spark.createDataFrame(
        [(category_id, 0) for category_id in page_lengths],
        "category_id bigint, next_offset bigint",
    )
    crawled = paging.crawl(
        cursors,
        paging.get_first_responses(
            spark.createDataFrame(responses, TABLE_SCHEMAS["product_pages"])
        ),
    )
    result = crawled.join(paging.compute_crawl_totals(crawled), "category_id")
    assert sorted(
        result.select("category_id", "next_offset", "complete", "total_pages").collect()
    ) == [
        (1, 106, True, 2),
        (2, 48, False, 1),
        (3, 240, False, 5),
        (4, 0, True, 0),
        (5, 0, False, 0),
    ]


@pytest.mark.parametrize("legs_per_block", [3, 1_000])
def test_blockwise_catch_up_matches_sequential_crawl(spark, tmp_path, legs_per_block):
    rng, responses = random.Random(1), []
    for category_id in range(25):
        offset = 0
        for _ in range(rng.randrange(40)):
            length = rng.choice([48] * 30 + [50, 96, 200, 7])
            responses += [(category_id, offset, None)] * rng.choice([0] * 6 + [1, 3])
            responses.append((category_id, offset, page(1, length)))
            offset += length
    tables = {
        "categories": [
            (category_id, "", "", False, rng.choice([0, 0, None, 48, 5]))
            for category_id in range(25)
        ],
        "product_pages": [
            (i, key, offset, at(i), 200, body)
            for i, (key, offset, body) in enumerate(responses)
        ],
    }
    inputs = Inputs(spark, write_tables(tmp_path, tables))
    final_cursors = crawl_until_done(
        get_pending_cursors(inputs["categories"]),
        inputs["product_pages"],
        legs_per_block,
    )
    assert_equals_sql(final_cursors, inputs.data_dir, crawl_sql.CAUGHT_UP_CURSORS)
