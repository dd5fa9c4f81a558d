"""Every query with an exact result must match its brute-force DuckDB reference SQL."""

from concurrent.futures import ThreadPoolExecutor
from itertools import product

import pytest

from shelfrank.plans import (
    combined,
    combined_sql,
    crawl,
    crawl_sql,
    dense,
    dense_sql,
    index,
    index_sql,
    lexical,
    lexical_sql,
    reports,
    reports_sql,
    request_log,
    request_log_sql,
    store,
    store_sql,
    streams,
    streams_sql,
)
from tests.comparison import assert_equals_sql

REFERENCE_SQL = {
    crawl.category_links: crawl_sql.CATEGORY_LINKS,
    crawl.category_sync: crawl_sql.SYNCED_CATEGORIES,
    crawl.category_bootstrap: crawl_sql.BOOTSTRAPPED_CURSORS,
    crawl.advance_crawl_cursors: crawl_sql.ADVANCED_CURSORS,
    crawl.crawl_to_completion: crawl_sql.CAUGHT_UP_CURSORS,
    crawl.fetch_products: crawl_sql.FETCHED_PRODUCTS,
    crawl.page_products: crawl_sql.PAGE_PRODUCTS,
    crawl.land_pages_by_day: crawl_sql.LANDED_COUNTS_BY_DAY,
    store.scan_landed_files: store_sql.FILE_CHECKS,
    store.clean_products: store_sql.CLEAN_RECORDS,
    store.rejected_products: store_sql.REJECTED_RECORDS,
    store.new_products: store_sql.NEW_PRODUCTS,
    store.load_landed_day: store_sql.STORE_AFTER_LATEST_DAY,
    store.daily_ingest: store_sql.STORE_AFTER_DAILY_RUN,
    store.backfill_landed_days: store_sql.BACKFILL_LEDGER,
    store.refresh_store: store_sql.REFRESHED_STORE,
    store.load_missed_folders: store_sql.STORE_AFTER_CATCH_UP,
    store.retire_unlisted_products: store_sql.POSTINGS_OF_LISTED_PRODUCTS,
    reports.crawl_progress: reports_sql.CRAWL_PROGRESS,
    reports.unlanded_products: reports_sql.UNLANDED_PRODUCTS,
    reports.stale_store_prices: reports_sql.STALE_PRICES,
    reports.price_history: reports_sql.PRICE_PERIODS,
    reports.product_categories: reports_sql.PRODUCT_CATEGORIES,
    reports.overlapping_category_groups: reports_sql.CATEGORY_GROUPS,
    reports.catalogue_summary: reports_sql.CATALOGUE_SUMMARY,
    index.analyze_names: index_sql.ANALYZED_NAMES,
    index.stem_vocabulary: index_sql.STEM_DICTIONARY,
    index.document_stats: index_sql.DOCUMENT_STATS,
    index.corpus_stats: index_sql.CORPUS_STATS,
    index.term_idf: index_sql.TERM_IDF,
    index.posting_weights: index_sql.POSTING_WEIGHTS,
    index.build_search_index: index_sql.POSTINGS,
    index.export_index_json: index_sql.TERM_MAPS,
    index.incremental_index_update: index_sql.UPDATED_TERM_STATS,
    index.reindex_renamed_products: index_sql.RENAMED_POSTINGS,
    lexical.bm25_search: lexical_sql.LEXICAL_HITS,
    lexical.bm25_symmetric_search: lexical_sql.SYMMETRIC_HITS,
    lexical.bm25_document_search: lexical_sql.DOCUMENT_HITS,
    lexical.imported_index_search: lexical_sql.LEXICAL_HITS,
    lexical.landing_to_search: lexical_sql.HITS_AFTER_LOAD,
    lexical.filtered_search: lexical_sql.FILTERED_HITS,
    lexical.search_facet_counts: lexical_sql.FACET_COUNTS,
    lexical.bm25_explain: lexical_sql.HIT_CONTRIBUTIONS,
    lexical.ranking_quality: lexical_sql.RANKING_QUALITY,
    lexical.bm25_parameter_sweep: lexical_sql.PARAMETER_SWEEP,
    request_log.search_dispatch: request_log_sql.REQUEST_HITS,
    request_log.query_term_weights: request_log_sql.QUERY_TERM_WEIGHTS,
    request_log.zero_hit_searches: request_log_sql.ZERO_HIT_TEXTS,
    request_log.spelling_suggestions: request_log_sql.SPELLING_SUGGESTIONS,
    request_log.query_completions: request_log_sql.COMPLETIONS,
    request_log.product_exposure: request_log_sql.PRODUCT_EXPOSURE,
    dense.embed_products: dense_sql.PRODUCT_VECTORS,
    dense.incremental_embedding_update: dense_sql.UPDATED_VECTORS,
    dense.reembed_renamed_products: dense_sql.RENAMED_VECTORS,
    dense.dense_search: dense_sql.DENSE_HITS,
    dense.dense_feedback_search: dense_sql.FEEDBACK_HITS,
    dense.dense_ranking_quality: dense_sql.DENSE_RANKING_QUALITY,
    dense.vector_neighbours: dense_sql.VECTOR_NEIGHBOURS,
    combined.hybrid_search: combined_sql.FUSED_HITS,
    combined.ranker_agreement: combined_sql.RANKER_AGREEMENT,
    combined.bm25_dense_rerank: combined_sql.RERANKED_HITS,
    streams.stream_category_sync: crawl_sql.SYNCED_CATEGORIES,
    streams.stream_load_products: streams_sql.STORE_AFTER_ALL_FILES,
    streams.stream_page_health: streams_sql.HOURLY_PAGE_HEALTH,
    streams.stream_index_update: streams_sql.UPDATED_POSTINGS,
    streams.stream_embedding_update: streams_sql.STREAMED_VECTORS,
    streams.stream_bm25_requests: streams_sql.LEXICAL_REQUEST_HITS,
    streams.stream_term_demand: streams_sql.DAILY_TERM_DEMAND,
}

EMPTY_INPUT_QUERIES = [
    crawl.category_bootstrap,
    crawl.crawl_to_completion,
    store.daily_ingest,
    store.backfill_landed_days,
    store.load_missed_folders,
    index.corpus_stats,
    lexical.bm25_parameter_sweep,
    request_log.search_dispatch,
    combined.ranker_agreement,
    streams.stream_term_demand,
]
CASES = [
    *product(["sample", "odd"], REFERENCE_SQL),
    *product(["empty"], EMPTY_INPUT_QUERIES),
]
MAX_CONCURRENT_CASES = 5


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir, odd_dir, empty_dir):
    """Run the selected cases concurrently, since a single case leaves most cores idle."""
    data_dirs = {"sample": data_dir, "odd": odd_dir, "empty": empty_dir}

    def compare(tables, query):
        assert_equals_sql(
            query(spark, data_dirs[tables]), data_dirs[tables], REFERENCE_SQL[query]
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(MAX_CONCURRENT_CASES)
    yield {
        (case["tables"], case["query"]): pool.submit(compare, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("tables", "query"), CASES)
def test_query_matches_reference_sql(comparisons, tables, query):
    comparisons[tables, query].result()
