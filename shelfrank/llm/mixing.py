"""Mix sources to target weights, as shards of fixed-length token blocks. Only built-in Spark functions are used.

1. Each source's documents are concatenated in pseudorandom order and split into blocks.
2. A source gets one slot per block of its target. Each slot is assigned a random shard, which gives multinomial source
   counts for each shard while the totals stay exact.
3. A source's slots iterate over its blocks, with a different pseudorandom permutation in each epoch.
4. Slots and blocks are joined by index.

Only token counts are used until the final step, and nothing is ordered or grouped by source alone. A token is a run of
characters other than ASCII whitespace. Null texts have no tokens, and a null source is treated as a separate source.
Rows with a null id are dropped, and the rest are deduplicated by id. The result depends on the seed, not on
partitioning.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.llm.common.documents import deduplicate_by_id
from shelfrank.operators.lookup import Lookup
from shelfrank.sources.workspace import materialize

TOKEN_PATTERN = r"[^\x20\x09-\x0D]+"
DOCUMENTS_PER_BUCKET = 50_000
_SLOTS_PER_RUN = 4_096
_SWAP_ROUNDS = 32


@dataclass(frozen=True)
class MixPlan:
    """A plan that assigns document token spans to output blocks and shards.

    ``sizes`` has each document's ``source`` and ``size``, and ``sources`` each source's ``source_size`` and
    ``target``. Each row of ``spans`` maps ``n_tokens`` tokens of ``doc_id``, starting at ``first_token``, to
    ``position`` in block ``slot`` of a ``source``, in output ``shard``.
    """

    documents: DataFrame
    sizes: DataFrame
    sources: Lookup
    spans: DataFrame

    def usage(self) -> DataFrame:
        """Return each document's ``size``, ``source_size``, ``target``, and tokens ``taken``, including repeats."""
        tokens_taken = self.spans.groupBy("doc_id").agg(
            F.sum("n_tokens").alias("taken")
        )
        doc_usage = (
            self.sources.join(self.sizes, "doc_id")
            .join(tokens_taken, "doc_id", "left")
            .fillna(0, ["taken"])
        )
        return doc_usage.select(
            "doc_id", "size", "source_size", "target", "taken", "source"
        )

    def excerpts(self) -> DataFrame:
        """Return the spans with their space-joined ``text``. Each document is shuffled and tokenized only once."""
        spans_by_doc = self.spans.groupBy("doc_id").agg(
            F.collect_list(F.struct(self.spans.drop("doc_id").columns)).alias("own")
        )
        joined = self.documents.select("doc_id", "text").join(
            spans_by_doc.hint("shuffle_hash"), "doc_id"
        )
        tokenized = joined.select(
            "doc_id",
            "own",
            F.regexp_extract_all("text", F.lit(TOKEN_PATTERN), 0).alias("tokens"),
        )
        text = F.array_join(
            F.slice(
                "tokens",
                (F.col("first_token") + 1).cast("int"),
                F.col("n_tokens").cast("int"),
            ),
            " ",
        )
        return tokenized.select("doc_id", "tokens", F.inline("own")).select(
            *self.spans.columns, text.alias("text")
        )

    def blocks(self) -> DataFrame:
        """Assemble the blocks: ``shard``, ``place`` within it, ``source``, ``n_tokens``, ``doc_ids`` and ``text``."""
        sorted_spans = F.array_sort(
            F.collect_list(F.struct("position", "doc_id", "text"))
        ).alias("parts")
        blocks = (
            self.excerpts()
            .groupBy("shard", "source", "slot")
            .agg(sorted_spans, F.sum("n_tokens").alias("n_tokens"))
        )
        random_order_window = Window.partitionBy("shard").orderBy(
            F.xxhash64("slot", "source"), "source", "slot"
        )
        return blocks.select(
            "shard",
            (F.row_number().over(random_order_window) - 1).alias("place"),
            "source",
            "n_tokens",
            F.col("parts.doc_id").alias("doc_ids"),
            F.array_join("parts.text", " ").alias("text"),
        )


def mix_sources(
    documents: DataFrame,
    weights: Mapping[str | None, float] | Sequence[float] = (3, 1, 2),
    budget: float = 1.5,
    max_epochs: int = 2,
    block_tokens: int = 1_024,
    blocks_per_shard: int = 4_096,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``documents`` (``doc_id``, ``text``, ``source``) with ``budget`` times their token count.

    ``weights`` is either a mapping by source, where missing sources get weight 0, or a sequence that is cycled over the
    sources in code point order, nulls last. Each source is capped at ``max_epochs`` epochs; any shortfall is
    redistributed among the others by weight. Each source meets its target to the nearest token, so the last block of an
    epoch and the last block sampled may be partial.
    """
    documents = deduplicate_by_id(
        documents.select(
            "doc_id", F.col("text").cast("string"), F.col("source").cast("string")
        )
    )
    token_count = F.coalesce(
        F.regexp_count("text", F.lit(TOKEN_PATTERN)), F.lit(0)
    ).cast("bigint")
    key = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    sizes = materialize(
        documents.select("doc_id", key.alias("source_key"), token_count.alias("size"))
    )
    sources = Lookup(
        _compute_token_targets(_weighted_sources(sizes, weights), budget, max_epochs),
        "source_key",
    )

    block_contents = _block_contents(sizes, sources, block_tokens, seed)
    # Force a sort-merge join: slots are exploded from a few rows, so Spark would underestimate and broadcast them.
    slots = _assign_slots(sources, block_tokens, blocks_per_shard, seed).hint("merge")
    n_tokens = F.least("n_tokens", F.col("wanted") - F.col("position"))
    spans = (
        block_contents.join(slots, ["source_key", "block"])
        .where("position < wanted")
        .withColumn("n_tokens", n_tokens)
    )
    columns = [
        "doc_id",
        "source",
        "shard",
        "slot",
        "position",
        "first_token",
        "n_tokens",
    ]
    return MixPlan(documents, sizes, sources, spans.select(columns))


def permute_index(index: Column, n: Column, key: Column) -> Column:
    """Apply a keyed pseudorandom permutation of ``0 .. n - 1`` (swap-or-not shuffle of Hoang, Morris and Rogaway)."""

    def swap_or_not(current: Column, round_number: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(key, round_number), n) - current, n)
        return F.when(
            F.xxhash64(key, round_number, F.greatest(current, partner)) < 0, partner
        ).otherwise(current)

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(_SWAP_ROUNDS)), index.cast("bigint"), swap_or_not
    )


def _weighted_sources(
    sizes: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    sources = sizes.groupBy("source_key").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("n_documents")
    )
    sources = sources.withColumn(
        "source", F.when(F.col("source_key") != "", F.substr("source_key", F.lit(2)))
    )
    if isinstance(weights, Mapping):
        weight_cases = (
            F.when(F.col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return sources.withColumn("weight", F.coalesce(*weight_cases, F.lit(0.0)))
    source_index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return sources.withColumn(
        "weight",
        F.lit([float(weight) for weight in weights])[source_index % len(weights)],
    )


def _compute_token_targets(
    sources: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Compute token targets by closed-form water-filling, over one row per source.

    Sources are sorted by capacity per unit weight. Each gives a candidate level: the remaining tokens per unit of
    remaining weight if all preceding sources were exhausted. The maximum candidate is the level that meets the budget.
    """
    capacity = F.col("source_size") * max_epochs
    weight = F.col("weight")
    capacity_window = Window.orderBy(
        F.try_divide(capacity, weight).asc_nulls_last(), "source_key"
    )
    full_window = capacity_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    remaining_tokens = F.sum("source_size").over(
        full_window
    ) * budget - _exclusive_cumsum(capacity, capacity_window)
    remaining_weight = F.sum(weight).over(full_window) - _exclusive_cumsum(
        weight, capacity_window
    )
    with_levels = sources.withColumn(
        "level", F.when(weight > 0, remaining_tokens / remaining_weight)
    )
    level = F.coalesce(F.max("level").over(full_window), F.lit(0.0))
    with_targets = with_levels.withColumn(
        "target", F.least(capacity.cast("double"), weight * level)
    )
    return with_targets.withColumn("mix_size", F.sum("target").over(full_window)).drop(
        "level", "weight"
    )


def _block_contents(
    sizes: DataFrame, sources: Lookup, block_tokens: int, seed: int
) -> DataFrame:
    """Return the document token spans that make up each block.

    A source's ``n`` documents are hashed into at least ``sqrt(n)`` buckets (the ``lane`` column). A document's offset
    is a running sum within its bucket plus a running sum over the buckets, so that no window partition is large.
    """
    n_buckets = F.ceil(
        F.greatest(F.sqrt("n_documents"), F.col("n_documents") / DOCUMENTS_PER_BUCKET)
    )
    doc_hash = F.xxhash64(F.lit(seed), "doc_id")
    bucketed = sources.join(sizes.where("size > 0"), "doc_id").select(
        *sizes.columns, F.pmod(doc_hash, n_buckets).alias("lane")
    )
    bucket_sizes = bucketed.groupBy("source_key", "lane").agg(
        F.sum("size").alias("lane_size")
    )
    bucket_start = _exclusive_cumsum(
        F.col("lane_size"), Window.partitionBy("source_key").orderBy("lane")
    )
    offset_in_bucket = _exclusive_cumsum(
        F.col("size"),
        Window.partitionBy("source_key", "lane").orderBy(doc_hash, "doc_id"),
    )
    with_offsets = bucketed.join(
        bucket_sizes.withColumn("lane_start", bucket_start), ["source_key", "lane"]
    )
    with_offsets = with_offsets.withColumn(
        "start", F.col("lane_start") + offset_in_bucket
    )

    start = F.col("start")
    end = F.col("start") + F.col("size")
    block_start = F.col("block") * block_tokens
    block_index = F.explode(
        F.sequence(
            _integer_divide(start, block_tokens), _integer_divide(end - 1, block_tokens)
        )
    )
    span_start = F.greatest(start, block_start)
    return with_offsets.withColumn("block", block_index).select(
        "source_key",
        "block",
        "doc_id",
        (span_start - block_start).alias("position"),
        (span_start - start).alias("first_token"),
        (F.least(end, block_start + block_tokens) - span_start).alias("n_tokens"),
    )


def _shard_counts(
    sources: DataFrame, block_tokens: int, blocks_per_shard: int, seed: int
) -> DataFrame:
    """Return the ``count`` of blocks per source and shard, assigning each block to a shard uniformly at random."""
    target_tokens = F.round("target").cast("bigint")
    source_size = F.col("source_size")
    n_slots = _integer_divide(target_tokens, source_size) * F.ceil(
        source_size / block_tokens
    ) + F.ceil(target_tokens % source_size / block_tokens)
    n_shards = F.ceil(F.col("mix_size") / (block_tokens * blocks_per_shard))
    slot_counts = sources.where(target_tokens > 0).select(
        "source_key", n_slots.alias("n_slots"), n_shards.alias("n_shards")
    )
    slot_runs = slot_counts.withColumn(
        "run",
        F.explode(F.sequence(F.lit(0), F.col("n_slots") - 1, F.lit(_SLOTS_PER_RUN))),
    )
    n_partitions = int(sources.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    draw_index = F.explode(
        F.sequence("run", F.least(F.col("run") + _SLOTS_PER_RUN, F.col("n_slots")) - 1)
    )
    shard = F.pmod(F.xxhash64(F.lit(seed), "source_key", "draw"), "n_shards")
    return (
        slot_runs.repartition(n_partitions)
        .withColumn("draw", draw_index)
        .groupBy("source_key", shard.alias("shard"))
        .count()
    )


def _assign_slots(
    sources: Lookup, block_tokens: int, blocks_per_shard: int, seed: int
) -> DataFrame:
    """Assign each slot of a source its ``shard``, its ``block``, and the remaining token target (``wanted``)."""
    counts = _shard_counts(sources.rows, block_tokens, blocks_per_shard, seed)
    counts = counts.withColumn(
        "first",
        _exclusive_cumsum(
            F.col("count"), Window.partitionBy("source_key").orderBy("shard")
        ),
    )
    n_partitions = int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slot = F.explode(F.sequence("first", F.col("first") + F.col("count") - 1))
    slots = (
        sources.join(counts, "shard").repartition(n_partitions).withColumn("slot", slot)
    )

    source_size = F.col("source_size")
    n_blocks = F.ceil(source_size / block_tokens)
    n_full_blocks = _integer_divide(source_size, block_tokens)
    epoch = _integer_divide(F.col("slot"), n_blocks)
    index_in_epoch = F.col("slot") % n_blocks
    # A partial final block stays last in its epoch, so that a slot's token offset can be derived from its index.
    block = F.when(
        index_in_epoch < n_full_blocks,
        permute_index(
            index_in_epoch, n_full_blocks, F.xxhash64(F.lit(seed), "source_key", epoch)
        ),
    ).otherwise(index_in_epoch)
    remaining_tokens = (
        F.round("target").cast("bigint")
        - epoch * source_size
        - index_in_epoch * block_tokens
    )
    return slots.select(
        "source_key",
        "source",
        "shard",
        "slot",
        block.alias("block"),
        remaining_tokens.alias("wanted"),
    )


def _exclusive_cumsum(value: Column, window: Window) -> Column:
    return (
        F.sum(value).over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        - value
    )


def _integer_divide(dividend: Column, divisor: Column | int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))
