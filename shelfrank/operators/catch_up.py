"""Replay crawl runs until every category is complete or has no responses left.

Replaying one run at a time would take as many steps as the longest category has pages. Instead the crawl is
built from *segments* (the ``leg`` column). A segment summarizes the crawl from a given offset: its end offset and
its page and failure counts. Segments are merged within blocks of offsets, then hierarchically across blocks, so a
task only ever holds one block and the number of passes is logarithmic in the length of the longest category.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.operators.lookup import Lookup
from shelfrank.operators.paging import (
    PAGE_SIZE,
    REQUEST_KEY,
    REQUESTS_PER_RUN,
    response_outcomes,
)
from shelfrank.sources.workspace import materialize

SEGMENTS_PER_BLOCK = 2_048


def crawl_until_done(
    cursors: DataFrame, pages: DataFrame, segments_per_block: int = SEGMENTS_PER_BLOCK
) -> DataFrame:
    """Return each cursor's final state with its run, page and failure counts.

    Each request consumes the earliest unused response for its offset. A failure ends the run, and the next
    run retries the request.
    """
    outcomes = materialize(response_outcomes(pages).drop("status_code").distinct())
    min_offset, max_offset = outcomes.agg(
        F.min("page_offset"), F.max("page_offset")
    ).first()
    segments = _build_page_segments(outcomes)
    start_offsets = cursors.select(
        "category_id", F.col("next_offset").alias("page_offset")
    )

    block_size = PAGE_SIZE * segments_per_block
    while max_offset is not None and max_offset - min_offset >= block_size:
        block = F.floor((F.col("page_offset") - min_offset) / block_size)
        cross_block_segments = segments.where(
            F.floor((F.col("leg.reached") - min_offset) / block_size) != block
        )
        entry_offsets = start_offsets.union(
            cross_block_segments.select("category_id", "leg.reached")
        ).distinct()
        segments = materialize(_chain_segments(entry_offsets, segments, block))
        block_size *= segments_per_block

    segment = F.col("leg")
    n_runs = F.when(segment.failures == 0, _count_runs(segment.pages)).otherwise(
        _count_runs(segment.head + 1) + segment.runs + _count_runs(segment.tail)
    )
    return _chain_segments(start_offsets, segments, block=F.lit(0)).select(
        "category_id",
        segment.reached.alias("next_offset"),
        segment.complete.alias("complete"),
        n_runs.alias("n_runs"),
        segment.pages.alias("n_pages"),
        segment.failures.alias("n_failures"),
    )


def _build_segment(reached: Column, complete: Column, **counts: Column) -> Column:
    """Build a segment struct; omitted counts default to 0.

    ``head`` and ``tail`` count the pages before the first and after the last failure, whose runs may be shared
    with adjacent segments. ``runs`` counts the runs between those two failures.
    """
    names = ("pages", "failures", "head", "runs", "tail")
    fields = (counts.get(name, F.lit(0)).cast("bigint").alias(name) for name in names)
    return F.struct(reached.alias("reached"), complete.alias("complete"), *fields)


def _count_runs(n_requests: Column) -> Column:
    """Return the number of runs needed for ``n_requests``, assuming only the last request can fail."""
    return F.ceil(n_requests / REQUESTS_PER_RUN)


def _build_page_segments(outcomes: DataFrame) -> DataFrame:
    """Build one segment per recorded request, covering its initial failures and its first success, if any."""
    succeeded = F.col("n_products").isNotNull()
    attempts = outcomes.withColumns(
        {
            "request": F.struct(*REQUEST_KEY),
            "turn": F.struct("fetched_at", "response_id"),
        }
    )
    first_success = F.min(F.struct("turn", "n_products")).alias("win")
    success_lookup = Lookup(
        attempts.where(succeeded).groupBy("request").agg(first_success), "request"
    )
    failures = (
        success_lookup.join(attempts.where(~succeeded), "response_id", "left")
        .where(F.col("win").isNull() | (F.col("turn") < F.col("win.turn")))
        .select("request.*", F.lit(1).alias("failures"))
    )
    requests = (
        success_lookup.rows.select("request.*", "win.n_products")
        .unionByName(failures, allowMissingColumns=True)
        .groupBy(*REQUEST_KEY)
        .agg(
            F.max("n_products").alias("n_products"),
            F.count("failures").alias("failures"),
        )
    )
    n_pages = succeeded.cast("int")
    n_failures = F.col("failures")
    segment = _build_segment(
        reached=F.col("page_offset") + F.coalesce("n_products", F.lit(0)),
        complete=F.coalesce(F.col("n_products") < PAGE_SIZE, F.lit(False)),
        pages=n_pages,
        failures=n_failures,
        head=F.when(n_failures == 0, n_pages).otherwise(0),
        runs=F.greatest(n_failures - 1, F.lit(0)),
        tail=n_pages,
    )
    return requests.select(*REQUEST_KEY, segment.alias("leg"))


def _merge_segments(first: Column, second: Column) -> Column:
    boundary_runs = F.when(
        (first.failures > 0) & (second.failures > 0),
        _count_runs(first.tail + second.head + 1),
    ).otherwise(0)
    return _build_segment(
        reached=second.reached,
        complete=second.complete,
        pages=first.pages + second.pages,
        failures=first.failures + second.failures,
        head=F.when(first.failures > 0, first.head).otherwise(
            first.pages + second.head
        ),
        runs=first.runs + boundary_runs + second.runs,
        tail=F.when(second.failures > 0, second.tail).otherwise(
            first.tail + second.pages
        ),
    )


def _chain_segments(
    entry_offsets: DataFrame, segments: DataFrame, block: Column
) -> DataFrame:
    """Merge the consecutive segments from each entry offset to the end of its block.

    Offsets never decrease, so a single pass over the block's segments in offset order is enough.
    """
    keys = ["category_id", "block"]
    sorted_segments = F.sort_array(F.collect_list(F.struct("page_offset", "leg")))
    blocks = (
        segments.withColumn("block", block)
        .groupBy(*keys)
        .agg(sorted_segments.alias("steps"))
    )

    def merge_if_next(acc: Column, step: Column) -> Column:
        is_next = (step.page_offset == acc.reached) & ~acc.complete
        return F.when(is_next, _merge_segments(acc, step.leg)).otherwise(acc)

    empty_segment = _build_segment(reached=F.col("page_offset"), complete=F.lit(False))
    merged = F.coalesce(
        F.aggregate("steps", empty_segment, merge_if_next), empty_segment
    )
    return (
        entry_offsets.withColumn("block", block)
        .join(blocks, keys, "left")
        .select(*REQUEST_KEY, merged.alias("leg"))
    )
