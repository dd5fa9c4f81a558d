"""Compression-based toxicity classifier: a window is toxic if it compresses better with the toxic dictionary.

Toxic and non-toxic texts differ in only a few words, and zstandard's built-in trainer fills both dictionaries with
their shared content. Texts are therefore encoded as fixed-width word and stem codes, so that every match is a whole
stem rather than an accidental substring, and each dictionary is trained on the discriminative stems of its class.
A text is classified by comparing the bytes saved in its toxic windows with a threshold calibrated on held-out
examples. Calibration also determines how the threshold scales with text length.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.common import arrays
from shelfrank.llm.common.calibration import Sigmoid
from shelfrank.llm.common.parcels import Batches, coalesce_batches
from shelfrank.llm.common.staging import working_space
from shelfrank.llm.common.words import PUNCTUATION, TokenizedTexts, slices
from shelfrank.operators.grouping import top_n_per_key
from shelfrank.operators.lookup import Lookup
from shelfrank.sources.workspace import materialize

CODES_PER_WINDOW = 96
_STEM_BYTES = np.arange(4, 9)
_STEM_MASKS = np.array([(1 << 8 * int(n)) - 1 for n in _STEM_BYTES], np.uint64)
# zstandard stores a block uncompressed unless it shrinks by a minimum amount, and does not search for matches in
# its last few bytes. Zero-padding each window works around both.
_PADDING = bytes(48)
_TOLERANCE_BYTES = 1
# Minimum frequency ratio between classes and log-likelihood ratio (p = 0.001) for a stem to be discriminative.
_MIN_LIFT, _MIN_EVIDENCE = 30, 10.83
_STEMS_PER_EXAMPLE = 3
_CALIBRATION_FOLDS = 5
_LENGTH_EXPONENTS = (0.0, 0.5, 1.0)


@dataclass(frozen=True)
class CompressionDictionaries:
    """Raw-content zstandard dictionaries for the non-toxic and toxic classes."""

    ordinary: bytes
    toxic: bytes

    def savings(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's bytes saved in windows that favour the toxic dictionary, and its total window count."""
        non_toxic = _create_compressor(self.ordinary)
        toxic = _create_compressor(self.toxic)
        savings, n_windows = [], []
        for batch in slices([pa.record_batch({"text": texts})]):
            windows, bounds = _windows(batch["text"])
            saved = np.array(
                [
                    len(non_toxic.compress(window)) - len(toxic.compress(window))
                    for window in windows
                ]
            )
            savings.append(arrays.list_sums(saved * (saved > _TOLERANCE_BYTES), bounds))
            n_windows.append(np.diff(bounds))
        return np.concatenate(savings), np.concatenate(n_windows)


@dataclass(frozen=True)
class Threshold:
    """A text of ``n`` windows is classified as toxic if at least ``n_bytes * n ** length_exponent`` bytes are saved."""

    n_bytes: float
    length_exponent: float

    def margins(self, saved: np.ndarray, n_windows: np.ndarray) -> np.ndarray:
        return np.log1p(saved / n_windows**self.length_exponent) - np.log1p(
            self.n_bytes
        )


@dataclass(frozen=True)
class ToxicityModel:
    dictionaries: CompressionDictionaries
    threshold: Threshold
    probability: Sigmoid

    def scores(self, texts: pa.Array) -> np.ndarray:
        return self.probability(
            self.threshold.margins(*self.dictionaries.savings(texts))
        )


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    examples_per_class: int = 5_000,
    max_stems: int = 16_384,
) -> ToxicityModel:
    """Train on the full text of a pseudorandom sample of at most ``examples_per_class`` documents per class.

    ``labels`` has ``doc_id`` and ``toxic``. Null labels are ignored, and a document with both labels is toxic. Each
    dictionary has at most ``max_stems`` stems. Without examples of both classes, no text is classified as toxic.
    """
    with working_space(documents.sparkSession):
        examples = materialize(_sample_examples(documents, labels, examples_per_class))
        held_out = F.xxhash64("text") % _CALIBRATION_FOLDS == 0
        calibration_dicts = _train_dictionaries(examples.where(~held_out), max_stems)
        return ToxicityModel(
            _train_dictionaries(examples, max_stems),
            *_calibrate(calibration_dicts, examples.where(held_out)),
        )


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, output_col: str = "score"
) -> DataFrame:
    """Add a toxicity score from 0 to 1 as ``output_col``, where 0.5 or more is toxic.

    A null or empty text saves no bytes and gets the same score as any text without a discriminative stem.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score_texts(texts: pa.Array) -> pa.Array:
        return pa.array(broadcast_model.value.scores(texts))

    return documents.withColumn(output_col, score_texts(F.col("text").cast("string")))


def _encode_words_and_stems(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the codes (each word followed by its stems), code offsets per word, and word offsets per text."""
    words = TokenizedTexts.of(texts, PUNCTUATION)
    lengths = words.ends - words.starts
    bounds = arrays.lengths_to_bounds(
        1 + np.clip(lengths - _STEM_BYTES[0] + 1, 0, len(_STEM_BYTES))
    )
    prefixes = np.ndarray(len(words.data) - 7, "<u8", words.data, strides=(1,))[
        words.starts
    ]
    codes = np.empty(bounds[-1], np.uint64)
    codes[bounds[:-1]] = words.hashes()
    for offset, (n_bytes, mask) in enumerate(zip(_STEM_BYTES, _STEM_MASKS), 1):
        word_idx = np.flatnonzero(lengths >= n_bytes)
        codes[bounds[word_idx] + offset] = arrays.mix64(prefixes[word_idx] & mask)
    return codes, bounds, words.bounds


def _windows(texts: pa.Array) -> tuple[Iterator[bytes], np.ndarray]:
    """Return the encoded windows of all texts (at least one per text) and the window offsets per text."""
    codes, code_bounds, word_bounds = _encode_words_and_stems(texts)
    bounds = code_bounds[word_bounds]
    n_windows = np.maximum(-(-np.diff(bounds) // CODES_PER_WINDOW), 1)
    starts = (
        np.repeat(bounds[:-1], n_windows)
        + arrays.concat_ranges(0, n_windows) * CODES_PER_WINDOW
    )
    offsets = (np.append(starts, len(codes)) * codes.itemsize).tolist()
    content = codes.tobytes()
    return (
        content[start:end] + _PADDING for start, end in zip(offsets, offsets[1:])
    ), arrays.lengths_to_bounds(n_windows)


def _create_compressor(content: bytes) -> zstandard.ZstdCompressor:
    parameters = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY,
        window_log=18,
        hash_log=17,
        chain_log=17,
        search_log=4,
        min_match=4,
    )
    dictionary = zstandard.ZstdCompressionDict(
        b"\xff" * 16 + content + b"\xff" * 16, zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def _sample_examples(
    documents: DataFrame, labels: DataFrame, per_class: int
) -> DataFrame:
    doc_labels = (
        labels.groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("boolean")).alias("toxic"))
        .dropna()
    )
    matched = doc_labels.join(documents.select("doc_id"), "doc_id", "left_semi")
    toxic, non_toxic = (
        matched.where(condition).orderBy(F.xxhash64("doc_id"))
        for condition in ("toxic", "NOT toxic")
    )
    sampled = Lookup(
        toxic.limit(per_class).union(non_toxic.limit(per_class)),
        "doc_id",
        2 * per_class,
    )
    texts = sampled.fetch(documents.select("doc_id", F.col("text").cast("string")))
    return texts.select("toxic", "text").dropna().distinct()


def _train_dictionaries(examples: DataFrame, max_stems: int) -> CompressionDictionaries:
    """Build each class's dictionary from its top-voted stems. Each example votes for its most discriminative ones.

    Using every significant stem instead would let one text with many near-duplicates dominate a dictionary.
    Ties between a word's stems go to the longest, since it is the least likely to match by chance.
    """
    top_stems = top_n_per_key(
        _find_discriminative_stems(examples),
        ["toxic"],
        [F.desc("evidence"), "code"],
        8 * max_stems,
    )
    top_stems = top_stems.toArrow().sort_by("code")
    if not len(top_stems):
        return CompressionDictionaries(b"", b"")
    stem_codes, stem_labels, ranks, evidence = (
        top_stems[name].to_numpy() for name in ("code", "toxic", "rank", "evidence")
    )

    def vote_for_stems(batches: Batches) -> Batches:
        for batch in slices(batches):
            codes, code_bounds, word_bounds = _encode_words_and_stems(batch["text"])
            word_idx = arrays.owners(code_bounds)
            text_idx = arrays.owners(word_bounds)[word_idx]
            stem_idx = np.searchsorted(stem_codes, codes.view(np.int64)).clip(
                max=len(stem_codes) - 1
            )
            labels = batch["toxic"].to_numpy(zero_copy_only=False)[text_idx]
            matches = np.flatnonzero(
                (stem_codes[stem_idx] == codes.view(np.int64))
                & (stem_labels[stem_idx] == labels)
            )
            matches = matches[
                np.lexsort([-matches, -evidence[stem_idx[matches]], word_idx[matches]])
            ]
            matches = matches[arrays.run_start_mask(word_idx[matches])]
            text_idx, _, stem_idx = np.unique(
                [text_idx[matches], ranks[stem_idx[matches]], stem_idx[matches]], axis=1
            )
            rank_in_text = arrays.concat_ranges(0, np.diff(arrays.run_bounds(text_idx)))
            best_idx = stem_idx[np.arange(len(stem_idx)) - rank_in_text]
            selected = stem_idx[
                (rank_in_text < _STEMS_PER_EXAMPLE)
                & (_STEMS_PER_EXAMPLE * evidence[stem_idx] >= evidence[best_idx])
            ]
            yield pa.record_batch(
                {"toxic": stem_labels[selected], "code": stem_codes[selected]}
            )

    votes = (
        examples.mapInArrow(vote_for_stems, "toxic boolean, code bigint")
        .groupBy("toxic", "code")
        .count()
    )
    sorted_votes = votes.toArrow().sort_by(
        [("count", "ascending"), ("code", "ascending")]
    )
    codes = sorted_votes["code"].to_numpy()
    toxic = sorted_votes["toxic"].to_numpy()
    return CompressionDictionaries(
        codes[~toxic][-max_stems:].tobytes(), codes[toxic][-max_stems:].tobytes()
    )


def _find_discriminative_stems(examples: DataFrame) -> DataFrame:
    """Return each discriminative stem's ``code``, its class as ``toxic``, and Dunning's G statistic as ``evidence``."""

    def extract_distinct_stems(batches: Batches) -> Batches:
        for batch in slices(batches):
            codes, code_bounds, word_bounds = _encode_words_and_stems(batch["text"])
            text_idx = arrays.owners(code_bounds[word_bounds])
            pairs = pa.table({"code": codes.view(np.int64), "text": text_idx})
            pairs = pairs.group_by(pairs.column_names, use_threads=False).aggregate([])
            toxic = batch["toxic"].cast("int64").take(pairs["text"])
            yield from pa.table({"code": pairs["code"], "toxic": toxic}).to_batches()

    def count_stems(batches: Batches) -> Batches:
        for stems in coalesce_batches(extract_distinct_stems(batches)):
            by_code = pa.table(stems).group_by("code", use_threads=False)
            yield from by_code.aggregate(
                [("toxic", "sum"), ("toxic", "count")]
            ).to_batches()

    def log_likelihood(hits: Column, n: int) -> Column:
        return sum(
            F.coalesce(k * F.log(F.try_divide(k, F.lit(n))), F.lit(0.0))
            for k in (hits, n - hits)
        )

    n_toxic, n_non_toxic = examples.agg(
        F.count_if("toxic"), F.count_if(~F.col("toxic"))
    ).first()
    toxic_hits = F.sum("toxic_sum")
    non_toxic_hits = F.sum("toxic_count") - F.sum("toxic_sum")
    per_class_ll = log_likelihood(toxic_hits, n_toxic) + log_likelihood(
        non_toxic_hits, n_non_toxic
    )
    evidence = 2 * (
        per_class_ll
        - log_likelihood(toxic_hits + non_toxic_hits, n_toxic + n_non_toxic)
    )
    lift = (
        (toxic_hits + 0.5)
        / (n_toxic + 1)
        / ((non_toxic_hits + 0.5) / (n_non_toxic + 1))
    )
    counts = examples.mapInArrow(
        count_stems, "code bigint, toxic_sum bigint, toxic_count bigint"
    )
    stems = counts.groupBy("code").agg(evidence.alias("evidence"), lift.alias("lift"))
    is_discriminative = (F.col("evidence") >= _MIN_EVIDENCE) & ~F.col("lift").between(
        1 / _MIN_LIFT, _MIN_LIFT
    )
    return stems.where(is_discriminative).select(
        "code", (F.col("lift") > 1).alias("toxic"), "evidence"
    )


def _calibrate(
    dictionaries: CompressionDictionaries, examples: DataFrame
) -> tuple[Threshold, Sigmoid]:
    """Select the threshold with the fewest errors, and fit a sigmoid that equals 0.5 at that threshold.

    Ties go to the smallest length exponent, then to the lowest threshold.
    """

    def compute_savings(batches: Batches) -> Batches:
        for batch in batches:
            yield pa.record_batch(
                [*dictionaries.savings(batch["text"]), batch["toxic"]],
                ["saved", "n_windows", "toxic"],
            )

    savings = examples.mapInArrow(
        compute_savings, "saved bigint, n_windows bigint, toxic boolean"
    ).toArrow()
    savings = savings.sort_by([(name, "ascending") for name in savings.column_names])
    saved, n_windows, toxic = (column.to_numpy() for column in savings.columns)

    def get_candidates(exponent: float) -> list[Threshold]:
        levels = np.union1d(saved / n_windows**exponent, [0, 2])
        return [
            Threshold(midpoint, exponent)
            for midpoint in ((levels[:-1] + levels[1:]) / 2).tolist()
        ]

    def count_errors(threshold: Threshold) -> int:
        return np.count_nonzero((threshold.margins(saved, n_windows) >= 0) != toxic)

    threshold = min(
        (
            candidate
            for exponent in _LENGTH_EXPONENTS
            for candidate in get_candidates(exponent)
        ),
        key=count_errors,
    )
    margins = threshold.margins(saved, n_windows)
    fitted = Sigmoid.fit(np.append(margins, -margins), np.append(toxic, ~toxic))
    return threshold, Sigmoid(fitted.slope if fitted.slope > 0 else 1.0)
