"""Split a corpus into blocks of a few megabytes and run batched lookups against the shards of a model.

A block requests each of its distinct words or n-grams once, so the most frequent word costs no more than any
other. Responses are returned in request order and need no join keys.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.common import arrays, parcels
from shelfrank.llm.common.parcels import Batches
from shelfrank.llm.common.words import TokenizedTexts, slices
from shelfrank.operators.grouping import repartition_by_key

BLOCK_BYTES = 6 << 20
# Words are identified by their 64-bit hash. This sentinel marks the end of a text and pads contexts before its start.
END_TOKEN = 0
_BYTES_PER_LOOKUP = 12 << 20
MESSAGE_SCHEMA = f"{parcels.PACKED_BATCH_SCHEMA}, block bigint"

RequestBuilder = Callable[[pa.StructScalar], tuple[pa.RecordBatch, np.ndarray]]
RequestHandler = Callable[[pa.RecordBatch], pa.RecordBatch]


def tokenised(texts: DataFrame) -> DataFrame:
    """Tokenize texts into one row per ``block``: ``documents``, ``tokens``, and the counted ``words`` they index.

    Block boundaries depend on how the input is partitioned and batched, so materialize the result before reusing it.
    """

    def build_blocks(batches: Batches) -> Batches:
        for block in parcels.coalesce_batches(slices(batches), BLOCK_BYTES):
            hashes, lengths = [], []
            for chunk in slices([block]):
                words = TokenizedTexts.of(chunk["text"])
                hashes.append(
                    np.insert(
                        words.hashes().view(np.int64), words.bounds[1:], END_TOKEN
                    )
                )
                lengths.append(np.diff(words.bounds) + 1)
            tokens, unique_hashes = pd.factorize(
                np.concatenate(hashes), size_hint=1 << 18
            )
            fields = {
                "documents": {
                    "doc_id": block["doc_id"],
                    "n_tokens": np.concatenate(lengths),
                },
                "tokens": {"word": tokens.astype(np.int32)},
                "words": {"word": unique_hashes, "count": np.bincount(tokens)},
            }
            row = {
                name: [parcels.serialized(pa.record_batch(columns))]
                for name, columns in fields.items()
            }
            yield pa.record_batch(
                {**row, "n_tokens": [len(tokens)], "n_words": [len(unique_hashes)]}
            )

    blocks = texts.mapInArrow(
        build_blocks,
        "documents binary, tokens binary, words binary, n_tokens bigint, n_words bigint",
    )
    return blocks.withColumn("block", F.monotonically_increasing_id())


def remap_word_ids(block: pa.StructScalar, ids: np.ndarray, counts: np.ndarray) -> dict:
    """Replace a block's words with the model's ids and counts, sorted by id, and reindex its tokens to match."""
    ids, first_indices, inverse_indices = np.unique(
        ids, return_index=True, return_inverse=True
    )
    tokens = inverse_indices.astype(np.int32)[
        parcels.opened(block["tokens"])["word"].to_numpy()
    ]
    return {
        "documents": pa.repeat(block["documents"], 1),
        "tokens": [parcels.serialized(pa.record_batch({"word": tokens}))],
        "words": [
            parcels.serialized(
                pa.record_batch({"id": ids, "count": counts[first_indices]})
            )
        ],
    }


def unpack_block(block: pa.StructScalar) -> list[list[np.ndarray]]:
    """Return the columns of an id-encoded block's documents (id, length), tokens (word) and words (id, count)."""
    batches = (parcels.opened(block[name]) for name in ("documents", "tokens", "words"))
    return [[column.to_numpy() for column in batch.columns] for batch in batches]


def pack_requests(blocks: DataFrame, build_requests: RequestBuilder) -> DataFrame:
    """Call ``build_requests`` on each block and pack the resulting rows into messages by target shard."""

    def pack_partition(batches: Batches) -> Batches:
        for block in (block for batch in batches for block in batch.to_struct_array()):
            messages = parcels.pack_by_partition(*build_requests(block))
            yield messages.append_column(
                "block", pa.repeat(block["block"], len(messages))
            )

    return blocks.mapInArrow(pack_partition, MESSAGE_SCHEMA)


def answered(
    blocks: DataFrame,
    build_requests: RequestBuilder,
    n_shards: int,
    open_shard: Callable[[int], RequestHandler],
) -> DataFrame:
    """Send each block's requests to their shards and return the responses."""
    return served(
        pack_requests(blocks, build_requests), blocks.count(), n_shards, open_shard
    )


def served(
    messages: DataFrame,
    n_blocks: int,
    n_shards: int,
    open_shard: Callable[[int], RequestHandler],
) -> DataFrame:
    """Route and handle the requests of ``n_blocks`` blocks. Shards are read-only, so hot ones are salted across tasks.

    A message's salt range is the number of tasks its shard would need if every block sent it a message of that size.
    """
    n_tasks = max(
        n_shards,
        parcels.estimate_partition_count(messages.sparkSession, n_blocks * BLOCK_BYTES),
    )
    salt = F.pmod(
        F.xxhash64("block"), F.ceil(F.length("parcel") / parcels.PART_BYTES * n_blocks)
    )
    partition_id = F.pmod(
        F.col("part") + F.pmod(F.xxhash64(salt), n_tasks), n_tasks
    ).cast("int")
    partitioned = messages.repartitionById(n_tasks, partition_id).sortWithinPartitions(
        "part"
    )
    return partitioned.mapInArrow(
        lambda batches: answer(batches, open_shard), MESSAGE_SCHEMA
    )


def answer(
    messages: Iterable[pa.RecordBatch], open_shard: Callable[[int], RequestHandler]
) -> Batches:
    """Replace each message's request payload with its response. Expects messages sorted by shard."""
    get_handler = lru_cache(maxsize=1)(open_shard)
    for batch in messages:
        sizes = pc.binary_length(batch["parcel"]).to_numpy()
        shard_ids = batch["part"].to_numpy()
        for start, end in pairwise(
            arrays.run_bounds(shard_ids, np.cumsum(sizes) // _BYTES_PER_LOOKUP)
        ):
            requests = [
                parcels.opened(payload) for payload in batch["parcel"][start:end]
            ]
            bounds, requests = arrays.lengths_to_bounds(
                list(map(len, requests))
            ), pa.concat_batches(requests)
            responses = get_handler(int(shard_ids[start]))(requests)
            response_slices = (responses[lo:hi] for lo, hi in pairwise(bounds))
            yield batch[start:end].set_column(
                1,
                "parcel",
                pa.array(map(parcels.serialized, response_slices), pa.binary()),
            )


def apply_with_responses(
    blocks: DataFrame,
    responses: Sequence[DataFrame],
    func: Callable[..., dict],
    schema: str,
) -> DataFrame:
    """Call ``func`` with each block and its response columns from each DataFrame in ``responses``, in shard order."""
    n_topics = len(responses)

    def apply_to_block(block: pa.Table, block_responses: pa.Table) -> pa.Table:
        block_responses = block_responses.sort_by("part")
        payloads_by_topic = (
            block_responses["parcel"].filter(
                block_responses["topic"].to_numpy() == topic
            )
            for topic in range(n_topics)
        )
        batches = (
            pa.concat_batches(list(map(parcels.opened, payloads)))
            for payloads in payloads_by_topic
        )
        columns = ([column.to_numpy() for column in batch] for batch in batches)
        return pa.table(func(block.to_struct_array()[0], *columns))

    all_responses = responses[0].withColumn("topic", F.lit(0))
    for topic, topic_responses in enumerate(responses[1:], 1):
        all_responses = all_responses.union(
            topic_responses.withColumn("topic", F.lit(topic))
        )
    left, right = (
        repartition_by_key(df, "block").groupBy("block")
        for df in (blocks, all_responses)
    )
    return left.cogroup(right).applyInArrow(apply_to_block, schema)


@dataclass(frozen=True)
class BlockNgrams:
    """Distinct n-grams of an id-encoded block: word ``ids`` by position, and which n-gram ends at each token."""

    ids: list[np.ndarray]
    counts: np.ndarray
    of_token: np.ndarray

    def shards(self, n_shards: int) -> np.ndarray:
        """Return each n-gram's shard, determined by the hash of its context."""
        context_bounds = arrays.run_bounds(*self.ids[:-1])
        hashes = arrays.row_hashes(
            np.array(
                [column[context_bounds[:-1]] for column in self.ids[:-1]], np.uint64
            ).T
        )
        return np.repeat((hashes % n_shards).astype(np.int32), np.diff(context_bounds))


def distinct_ngrams(block: pa.StructScalar, order: int) -> Iterator[BlockNgrams]:
    """Yield the n-grams of each length from 2 to ``order``, deduplicated by prefix index and last word."""
    (_, lengths), (tokens,), (ids, _) = unpack_block(block)
    doc_starts, columns, ngram_indices = (
        arrays.lengths_to_bounds(lengths)[:-1],
        [ids],
        tokens,
    )
    for _ in range(order - 1):
        contexts = np.roll(ngram_indices, 1)
        contexts[doc_starts] = len(columns[0])
        sort_indices = arrays.lexical_argsort([contexts, tokens])
        contexts, words = contexts.take(sort_indices), tokens.take(sort_indices)
        is_run_start = arrays.run_start_mask(contexts, words)
        run_starts, ngram_indices = np.flatnonzero(is_run_start), np.empty_like(tokens)
        ngram_indices[sort_indices] = np.cumsum(is_run_start, dtype=np.int32) - 1
        padded_columns = (np.append(column, ids[tokens[-1]]) for column in columns)
        columns = [
            *(column.take(contexts.take(run_starts)) for column in padded_columns),
            ids.take(words.take(run_starts)),
        ]
        yield BlockNgrams(
            columns, np.diff(run_starts, append=len(tokens)), ngram_indices
        )
