"""Tests for the predefined queries that summarize operator output, run on the smallest sample tables."""

import hashlib

import pytest

from shelfrank.llm import plans, plans_sql
from tests.comparison import assert_equals_sql, assert_same_rows, run_duckdb_query
from tests.llm.corpora import brute_force_remove_repeats


@pytest.fixture(scope="module")
def texts(small_data_dir):
    return [
        text
        for (text,) in run_duckdb_query(
            small_data_dir, "SELECT text FROM documents ORDER BY doc_id"
        )[1]
    ]


def test_warc_round_trip_matches_reference_sql(spark, small_data_dir):
    assert_equals_sql(
        plans.warc_round_trip(spark, small_data_dir),
        small_data_dir,
        plans_sql.ARCHIVED_PAGES,
    )


def test_substring_dedup_digests_match_brute_force(spark, small_data_dir, texts):
    expected = [
        (
            doc_id,
            len(remaining_bytes) + n_removed,
            n_removed,
            n_spans,
            hashlib.sha256(remaining_bytes).hexdigest(),
        )
        for doc_id, remaining_bytes, n_removed, n_spans in brute_force_remove_repeats(
            texts, 200
        )
    ]
    assert_same_rows(
        plans.documents_without_repeated_bytes(spark, small_data_dir), expected
    )


def test_passage_dedup_trims_later_duplicates_and_leaves_most_documents_unchanged(
    spark, small_data_dir, texts
):
    rows = sorted(
        plans.documents_without_repeated_passages(spark, small_data_dir).collect()
    )
    assert [row.text == text for row, text in zip(rows, texts, strict=True)] == [
        not row.has_repeat for row in rows
    ]
    long_duplicates = [
        row
        for row, text in zip(rows, texts)
        if texts.index(text) < row.doc_id and len(text.split()) >= 100
    ]
    assert long_duplicates and all(
        row.n_removed > 0.7 * row.n_bytes for row in long_duplicates
    )
    assert all(
        row.has_repeat
        for row, text in zip(rows, texts)
        if texts.index(text) < row.doc_id and text.split()
    )
    assert sum(row.has_repeat for row in rows) < len(rows) / 2


def test_flags_exactly_the_documents_containing_a_benchmark_item(
    spark, small_data_dir, texts
):
    items = [
        " ".join(item.split())
        for (item,) in run_duckdb_query(small_data_dir, "SELECT text FROM benchmark")[1]
    ]
    rows = sorted(plans.contaminated_documents(spark, small_data_dir).collect())
    assert [row.contaminated for row in rows] == [
        any(item in " ".join(text.split()) for item in items) for text in texts
    ]
