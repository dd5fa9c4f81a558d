"""Train an n-gram language model on a corpus of any size, and score texts with it.

Texts are split on ASCII whitespace, with A-Z lowercased. Every text gets one end token, even if it is null or empty.
The model uses interpolated absolute discounting, backing off to add-one smoothed unigrams:

    P(w | h) = max(count(h w) - discount, 0) / count(h) + backoff(h) * P(w | h without its first word)
    P(w)     = (count(w) + 1) / (tokens + distinct tokens + 1)

Nothing is pruned. The vocabulary is sharded by word and each order's trie by context, so smoothing is local to a
shard. No task reads more than one shard at a time, and nothing is broadcast. Rows with a null id are dropped, and the
rest are deduplicated by id.
"""

import json
from collections.abc import Callable, Iterable
from dataclasses import asdict, dataclass, replace
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.llm.common import arrays, parcels
from shelfrank.llm.common.documents import encode_documents
from shelfrank.llm.common.parcels import Batches
from shelfrank.llm.common.staging import staged_result, working_space
from shelfrank.llm.common.storage import memory_map_batch, save_batch
from shelfrank.llm.lm import blocks, trie
from shelfrank.sources.files import Folder
from shelfrank.sources.workspace import materialize, new_folder_path

_METADATA_FILE = "model.json"
_TRAINING_SCORES_DIR = "training-scores"
_SCORE_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
)
_UNKNOWN_ID = 0
_BYTES_PER_ENTRY = 20


@dataclass(frozen=True)
class NgramModel:
    """A trained model stored in the folder ``path``, which must be accessible to both Spark and Arrow."""

    path: str
    order: int
    n_tokens: int
    n_words: int
    max_id: int
    n_word_shards: int
    n_gram_shards: int

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        return cls(
            **json.loads(Folder(spark, path).read_bytes(_METADATA_FILE))
            | {"path": path}
        )

    def shard(self, order: int, shard: int) -> pa.RecordBatch:
        """Memory-map a shard. A model trained on an empty corpus has no shard files."""
        return (
            memory_map_batch(self.shard_path(order, shard))
            if self.n_tokens
            else pa.record_batch({})
        )

    def shard_path(self, order: int, shard: int) -> str:
        return f"{self.path}/order-{order}/shard-{shard:06d}.arrow"

    def n_shards(self, order: int) -> int:
        return self.n_word_shards if order == 1 else self.n_gram_shards

    def training_scores(self, spark: SparkSession) -> DataFrame:
        """Read the ``score_documents`` output for the training documents. Requires training ``with_scores``."""
        return spark.read.schema(_SCORE_SCHEMA).parquet(
            f"{self.path}/{_TRAINING_SCORES_DIR}"
        )


def train_ngram_model(
    documents: DataFrame,
    path: str,
    order: int = 3,
    discount: float = 0.9,
    with_scores: bool = False,
) -> NgramModel:
    """Count all n-grams of the documents up to ``order`` and save the model in a new folder.

    ``with_scores`` also saves its ``training_scores``. Each shard then looks up the n-grams that it has just counted,
    which avoids encoding and shuffling them a second time.
    """
    if order < 2 or not 0 < discount < 1:
        raise ValueError(
            "the order must be at least 2, and the discount must lie between 0 and 1"
        )
    spark = documents.sparkSession
    if Folder(spark, path).has("*"):
        raise FileExistsError(path)
    with working_space(spark):
        encoded_blocks_path = new_folder_path(spark, "blocks")
        with working_space(spark):
            corpus = materialize(blocks.tokenised(encode_documents(documents)))
            n_tokens, n_word_entries = (
                total or 0
                for total in corpus.agg(F.sum("n_tokens"), F.sum("n_words")).first()
            )
            shard_counts = (
                parcels.estimate_partition_count(spark, n * _BYTES_PER_ENTRY)
                for n in (n_word_entries, n_tokens)
            )
            model, id_responses = _build_vocabulary(
                corpus, NgramModel(path, order, n_tokens, 0, 0, *shard_counts)
            )
            corpus = materialize(
                _assign_word_ids(corpus, id_responses, model), encoded_blocks_path
            )
        responses_by_order = {
            length: _build_tries(corpus, model, length, discount, with_scores)
            for length in range(2, order + 1)
        }
        if with_scores:
            responses = [
                _complete_responses(partial_responses, model, length)
                for length, partial_responses in responses_by_order.items()
            ]
            _score_blocks(corpus, responses, model).write.parquet(
                f"{path}/{_TRAINING_SCORES_DIR}"
            )
    Folder(spark, path).publish(_METADATA_FILE, json.dumps(asdict(model)).encode())
    return model


@staged_result
def score_documents(documents: DataFrame, model: NgramModel) -> DataFrame:
    """Return each document's ``n_tokens``, in-vocabulary token count ``n_known``, and log10 probabilities.

    ``score`` uses the full model, and ``base_score`` only its unigrams.
    """
    # Assigning word ids keeps three copies of the tokens on disk, so encode half of the documents at a time.
    texts = encode_documents(documents)
    corpus = _numbered_half(texts, 0, model).union(_numbered_half(texts, 1, model))
    responses = [
        materialize(_lookup_ngrams(corpus, model, length))
        for length in range(2, model.order + 1)
    ]
    return _score_blocks(corpus, responses, model)


def _score_blocks(
    corpus: DataFrame, responses: list[DataFrame], model: NgramModel
) -> DataFrame:
    """Score the documents of id-encoded blocks, given the trie lookup responses for each order."""

    def score_block(block: pa.StructScalar, *block_responses: list[np.ndarray]) -> dict:
        (doc_ids, lengths), (tokens,), (_, counts) = blocks.unpack_block(block)
        unigram_probabilities = (counts + 1) / (model.n_tokens + model.n_words + 1)
        probabilities = unigram_probabilities.take(tokens)
        for ngrams, codes in zip(
            blocks.distinct_ngrams(block, model.order), block_responses
        ):
            probability_codes, backoff_codes = codes_by_ngram = np.empty(
                (2, len(ngrams.counts)), np.uint8
            )
            codes_by_ngram[
                :, parcels.argsort_by_partition(ngrams.shards(model.n_gram_shards))
            ] = codes
            probabilities *= trie.PROBABILITIES.take(
                backoff_codes.take(ngrams.of_token)
            )
            probabilities += trie.PROBABILITIES.take(
                probability_codes.take(ngrams.of_token)
            )
        token_metrics = {
            "n_known": np.sign(counts).take(tokens),
            "base_score": np.log10(unigram_probabilities).take(tokens),
            "score": np.log10(probabilities),
        }
        doc_metrics = {
            name: arrays.list_sums(values, arrays.lengths_to_bounds(lengths))
            for name, values in token_metrics.items()
        }
        return {"doc_id": doc_ids, "n_tokens": lengths, **doc_metrics}

    return blocks.apply_with_responses(corpus, responses, score_block, _SCORE_SCHEMA)


def _words_by_shard(
    model: NgramModel, block: pa.StructScalar
) -> tuple[pa.RecordBatch, np.ndarray]:
    words = parcels.opened(block["words"])
    return words, words["word"].to_numpy() % model.n_word_shards


def _save_shards(
    packed_counts: DataFrame,
    model: NgramModel,
    order: int,
    encode: Callable[..., pa.RecordBatch],
    reply: bool,
) -> DataFrame:
    """Encode and save each shard's rows. If ``reply`` is set, also look the rows up and materialize the responses.

    Each response includes the ``n_rows`` that its shard saved. A shard with too many requests for one task returns them
    unchanged, with ``answered`` false. A shard without rows gets an empty file, so a missing file is always an error.
    """

    def save_shard(messages: Iterable[pa.RecordBatch]) -> int:
        shard = TaskContext.get().partitionId()
        rows = parcels.unpack_batches(messages)
        shard_batch = encode(rows, shard) if rows else pa.record_batch({})
        save_batch(model.shard_path(order, shard), shard_batch)
        return len(shard_batch)

    def save_and_respond(batches: Batches) -> Batches:
        if not reply:
            save_shard(batches)
            return
        n_rows = save_shard(messages := list(batches))
        fits_one_task = sum(batch.nbytes for batch in messages) <= parcels.PART_BYTES
        for batch in (
            blocks.answer(messages, partial(_open_request_handler, model, order))
            if fits_one_task
            else messages
        ):
            batch = batch.append_column("n_rows", pa.repeat(n_rows, len(batch)))
            yield batch.append_column("answered", pa.repeat(fits_one_task, len(batch)))

    partitioned = packed_counts.repartitionById(model.n_shards(order), "part")
    return materialize(
        partitioned.mapInArrow(
            save_and_respond,
            f"{blocks.MESSAGE_SCHEMA}, n_rows bigint, answered boolean",
        )
    )


def _complete_responses(
    partial_responses: DataFrame, model: NgramModel, order: int
) -> DataFrame:
    """Complete the responses of newly saved shards by spreading hot shards' pending requests across several tasks."""
    completed, pending = (
        partial_responses.where(condition).drop("n_rows", "answered")
        for condition in ("answered", "NOT answered")
    )
    if n_blocks := pending.select("block").distinct().count():
        return completed.union(
            blocks.served(
                pending,
                n_blocks,
                model.n_shards(order),
                partial(_open_request_handler, model, order),
            )
        )
    return completed


def _open_request_handler(
    model: NgramModel, order: int, shard: int
) -> blocks.RequestHandler:
    """Open a shard and return a handler for word or n-gram lookups. Any counts in the requests are ignored."""
    shard_batch = model.shard(order, shard)
    if order == 1:
        return partial(_lookup_ids_and_counts, shard_batch)
    if not len(shard_batch):
        return lambda asked: _to_record_batch(trie.unseen_context_codes(len(asked)))
    shard_trie = trie.Trie(shard_batch)
    return lambda asked: _to_record_batch(
        shard_trie.look_up([column.to_numpy() for column in asked.columns[:order]])
    )


def _lookup_ids_and_counts(
    known: pa.RecordBatch, asked: pa.RecordBatch
) -> pa.RecordBatch:
    if not len(known):
        return pa.record_batch(
            dict.fromkeys(["id", "count"], np.zeros(len(asked), np.int64))
        )
    indices = pc.index_in(asked["word"], known["word"])
    return pa.record_batch(
        {name: known[name].take(indices).fill_null(0) for name in ("id", "count")}
    )


def _build_vocabulary(
    corpus: DataFrame, model: NgramModel
) -> tuple[NgramModel, DataFrame]:
    """Save the vocabulary shards. Return the updated model and the lookup responses for each block's words.

    Ids are assigned by descending frequency and interleaved across shards, which keeps the tries' values small.
    """

    def assign_ids(rows: pa.RecordBatch, shard: int) -> pa.RecordBatch:
        words = (
            pa.table(rows)
            .group_by("word", use_threads=False)
            .aggregate([("count", "sum")])
        )
        words = (
            words.sort_by([("count_sum", "descending"), ("word", "ascending")])
            .combine_chunks()
            .to_batches()[0]
        )
        ids = _UNKNOWN_ID + 1 + shard + np.arange(len(words)) * model.n_word_shards
        return pa.record_batch(
            {"word": words["word"], "id": ids, "count": words["count_sum"]}
        )

    packed_counts = blocks.pack_requests(
        corpus.select("block", "words"), partial(_words_by_shard, model)
    )
    partial_responses = _save_shards(packed_counts, model, 1, assign_ids, reply=True)
    shard_sizes = partial_responses.select("part", "n_rows").distinct()
    n_words, max_shard_size = (
        shard_sizes.agg(F.sum("n_rows"), F.max("n_rows")).fillna(0).first()
    )
    return replace(
        model, n_words=n_words, max_id=max_shard_size * model.n_word_shards
    ), _complete_responses(partial_responses, model, 1)


@staged_result
def _numbered_half(texts: DataFrame, half: int, model: NgramModel) -> DataFrame:
    corpus = materialize(
        blocks.tokenised(texts.where(F.pmod(F.xxhash64("doc_id"), F.lit(2)) == half))
    )
    words = corpus.select("block", "words")
    id_responses = blocks.answered(
        words,
        partial(_words_by_shard, model),
        model.n_word_shards,
        partial(_open_request_handler, model, 1),
    )
    return _assign_word_ids(corpus, id_responses, model).withColumn(
        "block", 2 * F.col("block") + half
    )


def _assign_word_ids(
    corpus: DataFrame, responses: DataFrame, model: NgramModel
) -> DataFrame:
    """Replace the blocks' words with the ids and counts returned by the vocabulary shards.

    A word's shard is enough to locate its response, so the incompressible hashes are dropped before the shuffle.
    """
    id_type = np.int32 if model.max_id < 2**31 else np.int64

    def drop_hashes(batches: Batches) -> Batches:
        for batch in batches:
            shards_by_block = (
                _words_by_shard(model, block)[1].astype(np.int32)
                for block in batch.to_struct_array()
            )
            packed = [
                parcels.serialized(pa.record_batch({"shard": shard_ids}))
                for shard_ids in shards_by_block
            ]
            yield batch.drop_columns("words").append_column(
                "shards", pa.array(packed, pa.binary())
            )

    def remap_block(block: pa.StructScalar, block_responses: list[np.ndarray]) -> dict:
        sort_indices = parcels.argsort_by_partition(
            parcels.opened(block["shards"])["shard"].to_numpy()
        )
        ids = np.empty(len(sort_indices), id_type)
        counts = np.empty(len(sort_indices), np.int64)
        ids[sort_indices], counts[sort_indices] = block_responses
        return {
            "block": pa.repeat(block["block"], 1),
            **blocks.remap_word_ids(block, ids, counts),
        }

    base_schema = "block bigint, documents binary, tokens binary"
    blocks_without_hashes = corpus.select(
        "block", "documents", "tokens", "words"
    ).mapInArrow(drop_hashes, f"{base_schema}, shards binary")
    return blocks.apply_with_responses(
        blocks_without_hashes, [responses], remap_block, f"{base_schema}, words binary"
    )


def _build_tries(
    corpus: DataFrame, model: NgramModel, order: int, discount: float, reply: bool
) -> DataFrame:
    def count_ngrams(block: pa.StructScalar) -> tuple[pa.RecordBatch, np.ndarray]:
        *_, ngrams = blocks.distinct_ngrams(block, order)
        return _to_record_batch(
            [*ngrams.ids, ngrams.counts.astype(np.int32)]
        ), ngrams.shards(model.n_gram_shards)

    def encode(rows: pa.RecordBatch, _: int) -> pa.RecordBatch:
        return trie.build(*_sum_ngram_counts(rows), discount)

    return _save_shards(
        blocks.pack_requests(corpus, count_ngrams), model, order, encode, reply
    )


def _sum_ngram_counts(rows: pa.RecordBatch) -> tuple[list[np.ndarray], np.ndarray]:
    """Sum the counts by n-gram. Return the sorted, distinct n-grams and their totals."""
    *ngrams, counts = (column.to_numpy() for column in rows.columns)
    sort_indices = arrays.lexical_argsort(ngrams)
    group_bounds = arrays.run_bounds(*(column[sort_indices] for column in ngrams))
    totals = np.diff(arrays.lengths_to_bounds(counts[sort_indices])[group_bounds])
    first_indices = sort_indices[group_bounds[:-1]]
    return [column[first_indices] for column in ngrams], totals


def _lookup_ngrams(corpus: DataFrame, model: NgramModel, order: int) -> DataFrame:
    def build_requests(block: pa.StructScalar) -> tuple[pa.RecordBatch, np.ndarray]:
        *_, ngrams = blocks.distinct_ngrams(block, order)
        return _to_record_batch(ngrams.ids), ngrams.shards(model.n_gram_shards)

    return blocks.answered(
        corpus,
        build_requests,
        model.n_gram_shards,
        partial(_open_request_handler, model, order),
    )


def _to_record_batch(columns: list[np.ndarray]) -> pa.RecordBatch:
    return pa.record_batch(
        {str(position): column for position, column in enumerate(columns)}
    )
