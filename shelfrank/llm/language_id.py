"""Hierarchical language identification: predict the language family, then the language within it.

Families are classified with one-vs-rest linear support vector machines (SVMs). Closely related languages differ in
only a few features, which a flat classifier underweights, so each family uses one-vs-one classifiers with voting.
Features are hashed words and byte trigrams with log-scaled counts and L2 normalisation.

Training uses all labelled texts: they are partitioned into shards, and the per-shard classifiers are averaged.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import combinations, groupby, pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.common import arrays
from shelfrank.llm.common.calibration import Sigmoid
from shelfrank.llm.common.documents import unique_column_name
from shelfrank.llm.common.staging import working_space
from shelfrank.llm.common.words import PUNCTUATION, TokenizedTexts, slices
from shelfrank.operators.grouping import repartition_by_key
from shelfrank.operators.lookup import Lookup
from shelfrank.session import small_arrow_batches
from shelfrank.sources.workspace import materialize

UNDETERMINED = "und"
# ISO 639-1 codes by language family. An unlisted language is treated as its own family.
LANGUAGE_FAMILIES = {
    "Germanic": "af da de en fo fy is lb nb nl nn no sv",
    "Romance": "ca es fr gl it la oc pt ro",
    "Slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "Baltic": "lt lv",
    "Celtic": "br cy ga gd",
    "Finnic": "et fi",
    "Indo-Iranian": "bn fa gu hi mr ne pa ps ur",
    "Malayic": "id ms",
    "Semitic": "am ar he mt",
    "Turkic": "az kk ky tk tr tt uz",
}
N_FEATURES = 1 << 17
# Each classifier has 512 KB of weights, so this caps the broadcast model at 256 MB.
MAX_CLASSIFIERS = 512
_CALIBRATION_FOLDS = 5
_EPOCHS = 8
# Per-language minimum when splitting into shards. Rare languages are replicated instead, so every shard includes them.
_MIN_EXAMPLES_PER_SHARD = 50
# Texts with more copies than this are deduplicated before the shuffle; all others are deduplicated after it.
_MAX_SHUFFLED_DUPLICATES = 100
_SCORE_DECIMALS = 5
_CLASSIFIER_SCHEMA = "contest int, weights binary, slope double"


@dataclass(frozen=True)
class SparseFeatures:
    """A feature matrix in CSR format. The entries for text ``i`` lie between ``bounds[i]`` and ``bounds[i + 1]``."""

    columns: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        words = TokenizedTexts.of(pc.utf8_lower(texts), PUNCTUATION + b"0123456789")
        letters = np.where(
            (words.data - np.uint8(ord("a")) < 26) | (words.data > 127),
            words.data,
            np.uint8(0),
        )
        letter_idx = np.flatnonzero(letters)
        trigrams = (
            np.ndarray(len(letters) - 3, "<u4", letters, strides=(1,))[letter_idx - 1]
            << 8
        )
        trigrams = (
            (trigrams >> 8)
            * np.uint32(arrays.GOLDEN_GAMMA >> np.uint64(32))
            // np.uint32((1 << 32) // N_FEATURES)
        )
        keys = np.concatenate(
            [
                arrays.owners(np.searchsorted(letter_idx, words.text_starts))
                * N_FEATURES
                + trigrams,
                arrays.owners(words.bounds) * N_FEATURES
                + (words.hashes().view(np.int64) & (N_FEATURES - 1)),
            ]
        ).astype(np.min_scalar_type(len(texts) * N_FEATURES))
        keys.sort()
        runs = arrays.run_bounds(keys)
        keys = keys[runs[:-1]]
        values = 1 + np.log(np.diff(runs).astype(np.float32))
        bounds = np.searchsorted(keys, np.arange(len(texts) + 1) * N_FEATURES)
        values /= np.repeat(
            np.sqrt(arrays.list_sums(values * values, bounds)), np.diff(bounds)
        )
        return cls((keys & (N_FEATURES - 1)).astype(np.int64), values, bounds)

    @classmethod
    def joined(cls, parts: list[Self]) -> Self:
        components = [
            (part.columns, part.values, np.diff(part.bounds)) for part in parts
        ]
        columns, values, lengths = map(np.concatenate, zip(*components))
        return cls(columns, values, arrays.lengths_to_bounds(lengths))

    def select(self, rows: np.ndarray) -> Self:
        lengths = np.diff(self.bounds)[rows]
        entries = arrays.concat_ranges(self.bounds[rows], lengths)
        return type(self)(
            self.columns[entries],
            self.values[entries],
            arrays.lengths_to_bounds(lengths),
        )

    def dot(self, weights: np.ndarray) -> np.ndarray:
        return arrays.list_sums(weights[self.columns] * self.values, self.bounds)


@dataclass(frozen=True)
class CalibratedSvm:
    """A linear SVM with a sigmoid calibration that maps margins to probabilities."""

    weights: np.ndarray
    probability: Sigmoid


@dataclass(frozen=True)
class LanguageModel:
    languages: dict[str, list[str]]
    family_machines: dict[str, CalibratedSvm]
    pair_machines: dict[tuple[str, str], CalibratedSvm]

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the predicted language and score for each text.

        The score is the family probability times the language's lowest pairwise probability within that family.
        """
        features = SparseFeatures.of(texts)
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        predicted_families, family_scores = self._families(features)
        for family_idx, languages in enumerate(self.languages.values()):
            rows = np.flatnonzero(
                (predicted_families == family_idx)
                & texts.is_valid().to_numpy(zero_copy_only=False)
            )
            labels[rows], language_scores = self._vote(features.select(rows), languages)
            scores[rows] = family_scores[rows] * language_scores
        return labels, scores

    def _families(self, features: SparseFeatures) -> tuple[np.ndarray, np.ndarray]:
        rows = np.arange(len(features.bounds) - 1)
        if not self.family_machines:
            return np.zeros_like(rows), np.ones(len(rows))
        classifiers = [self.family_machines[family] for family in self.languages]
        margins = np.array([features.dot(svm.weights) for svm in classifiers])
        probabilities = np.array(
            [svm.probability(margin) for svm, margin in zip(classifiers, margins)]
        )
        predicted_families = margins.argmax(axis=0)
        return predicted_families, probabilities[predicted_families, rows]

    def _vote(
        self, features: SparseFeatures, languages: list[str]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Select the language with the most one-vs-one votes, breaking ties by highest minimum pairwise probability."""
        shape = len(languages), len(features.bounds) - 1
        votes, min_probs = np.zeros(shape), np.ones(shape)
        for first, second in combinations(range(len(languages)), 2):
            svm = self.pair_machines[languages[first], languages[second]]
            margins = features.dot(svm.weights)
            votes[first] += margins >= 0
            votes[second] += margins < 0
            min_probs[first] = np.minimum(min_probs[first], svm.probability(margins))
            min_probs[second] = np.minimum(
                min_probs[second], 1 - svm.probability(margins)
            )
        best_idx = (votes + min_probs / 2).argmax(axis=0)
        return (
            np.array(languages, object)[best_idx],
            min_probs[best_idx, np.arange(shape[1])],
        )


def train_language_model(
    labelled: DataFrame,
    examples_per_language: int = 1_000,
    families: Mapping[str, str] = LANGUAGE_FAMILIES,
    cost: float = 4.0,
) -> LanguageModel:
    """Train the classifiers on the full text of every row. Requires ``doc_id``, ``text`` and ``lang`` columns.

    ``examples_per_language`` is the approximate number of texts per shard for the most frequent language. Texts are
    deduplicated within each language. Rows with a null language or no letters are ignored.
    """
    spark = labelled.sparkSession
    with working_space(spark):
        examples = _prepare_examples(labelled)
        key_stats = materialize(
            examples.groupBy("key").agg(
                F.count("*").alias("copies"), F.min("doc_id").alias("first")
            )
        )
        counts = dict(
            key_stats.groupBy("key.lang").count().limit(MAX_CLASSIFIERS + 1).collect()
        )
        labels = sorted(counts)
        family_by_language = {
            language: family
            for family, members in families.items()
            for language in members.split()
        }
        languages = defaultdict(list)
        for label in labels:
            languages[family_by_language.get(label, label)].append(label)

        family_labels = list(languages) if len(languages) > 1 else []
        pairs = [
            pair for members in languages.values() for pair in combinations(members, 2)
        ]
        problems = [(languages[family], labels) for family in family_labels] + [
            (pair[:1], pair) for pair in pairs
        ]
        if len(problems) > MAX_CLASSIFIERS:
            raise ValueError(
                f"these languages need more than {MAX_CLASSIFIERS} classifiers; use smaller families"
            )
        if not problems:
            return LanguageModel(dict(languages), {}, {})
        shards, n_shards = _assign_shards(
            _deduplicate_hot_keys(examples, key_stats), counts, examples_per_language
        )
        classifiers = _fit_classifiers(shards, n_shards, problems, cost)
    return LanguageModel(
        dict(languages),
        dict(zip(family_labels, classifiers)),
        dict(zip(pairs, classifiers[len(family_labels) :])),
    )


def identify_languages(
    documents: DataFrame, model: LanguageModel, label_col="lang_pred", score_col="score"
) -> DataFrame:
    """Add the language predicted from each row's full ``text`` as ``label_col`` and a 0-1 score as ``score_col``.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model has no languages.
    Ties between families or languages are broken by language code order.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("label string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        results = [
            broadcast_model.value.predict(chunk["text"])
            for chunk in slices([pa.record_batch({"text": texts})])
        ]
        labels, scores = map(np.concatenate, zip(*results))
        return pa.StructArray.from_arrays(
            [pa.array(labels, pa.string()), pa.array(scores)], ["label", "score"]
        )

    temp_col = unique_column_name(documents, "prediction")
    # Mark the UDF nondeterministic so Spark does not evaluate it again for a downstream filter on the score.
    predicted = documents.withColumn(
        temp_col, predict.asNondeterministic()(_text_with_letters())
    )
    return predicted.withColumns(
        {label_col: F.col(temp_col)["label"], score_col: F.col(temp_col)["score"]}
    ).drop(temp_col)


def median_scores_by_language(
    labelled: DataFrame, model: LanguageModel
) -> dict[str, float]:
    """Return the median score per ``lang`` over distinct texts that contain a letter.

    Scores are rounded to five decimals and pre-aggregated into counts, which bounds the number of rows per language.
    """
    scored = identify_languages(_prepare_examples(labelled), model)
    scores = scored.select(
        "key", F.round("score", _SCORE_DECIMALS).alias("score")
    ).distinct()
    score_counts = scores.groupBy("key.lang", "score").count()
    return dict(
        score_counts.groupBy("lang")
        .agg(F.percentile("score", 0.5, F.col("count")))
        .collect()
    )


def fit_svm(
    features: SparseFeatures, is_positive: np.ndarray, cost: float
) -> np.ndarray:
    """Minimise the squared hinge loss by dual coordinate descent (Hsieh et al., 2008), with balanced class weights."""
    signs = np.where(is_positive, 1.0, -1.0)
    ridge_terms = np.where(is_positive, is_positive.sum(), (~is_positive).sum()) / (
        cost * len(is_positive)
    )
    rows = [
        (features.columns[start:end], features.values[start:end])
        for start, end in pairwise(features.bounds)
    ]
    weights = np.zeros(N_FEATURES)
    duals = np.zeros(len(rows))
    rng = np.random.default_rng(0)
    for _ in range(_EPOCHS):
        for row in rng.permutation(len(rows)):
            columns, values = rows[row]
            gradient = (
                signs[row] * (weights[columns] * values).sum()
                - 1
                + ridge_terms[row] * duals[row]
            )
            if step := max(-duals[row], -gradient / (1 + ridge_terms[row])):
                duals[row] += step
                weights[columns] += step * signs[row] * values
    return weights.astype(np.float32)


def _text_with_letters() -> Column:
    text = F.col("text").cast("string")
    return F.when(text.rlike(r"\p{L}"), F.make_valid_utf8(text))


def _prepare_examples(labelled: DataFrame) -> DataFrame:
    """Keep rows with a language and at least one letter, and add a deduplication ``key`` of ``lang`` and text hash."""
    texts = labelled.select(
        "doc_id", F.col("lang").cast("string"), _text_with_letters().alias("text")
    )
    key = F.struct("lang", F.xxhash64("text").alias("hash"))
    return texts.dropna(subset=["lang", "text"]).select(
        "doc_id", key.alias("key"), "text"
    )


def _deduplicate_hot_keys(examples: DataFrame, key_stats: DataFrame) -> DataFrame:
    """Keep only the lowest ``doc_id`` for each heavily duplicated text to avoid skewing its shard."""
    hot_keys = Lookup(
        key_stats.where(F.col("copies") > _MAX_SHUFFLED_DUPLICATES), "key"
    )
    return hot_keys.join(examples, "doc_id", "left").where(
        "copies IS NULL OR doc_id <=> first"
    )


def _assign_shards(
    examples: DataFrame, counts: dict[str, int], examples_per_language: int
) -> tuple[DataFrame, int]:
    """Assign each example a ``shard``, replicating rare languages across shards. Also return the shard count."""
    target_shards = math.ceil(max(counts.values()) / examples_per_language)
    splits = {
        lang: min(target_shards, max(count // _MIN_EXAMPLES_PER_SHARD, 1))
        for lang, count in counts.items()
    }
    n_shards = max(splits.values())
    n_splits = F.create_map(
        *(F.lit(item) for entry in splits.items() for item in entry)
    )[F.col("key.lang")]
    shard_ids = F.sequence(
        F.pmod("key.hash", n_splits).cast("int"), F.lit(n_shards - 1), n_splits
    )
    return (
        examples.select(
            F.explode(shard_ids).alias("shard"), "key.lang", "key.hash", "text"
        ),
        n_shards,
    )


def _fit_classifiers(
    shards: DataFrame, n_shards: int, problems: list[tuple], cost: float
) -> list[CalibratedSvm]:
    """Fit a classifier for each binary problem on every shard, then average across shards.

    Each problem is a tuple of its positive languages and all the languages it is trained on.
    """

    def fit_shard(rows: pa.Table) -> pa.RecordBatch:
        features, languages, is_holdout = _featurize_shard(rows)
        classifiers = [
            _fit_classifier(
                features,
                np.isin(languages, labels),
                np.isin(languages, positive_labels),
                is_holdout,
                cost,
            )
            for positive_labels, labels in problems
        ]
        weights, slopes = zip(
            *((svm.weights, svm.probability.slope) for svm in classifiers)
        )
        return _classifiers_to_batch(range(len(problems)), weights, slopes)

    # Fit and sum in one step: a task uses one Python worker per step, and executors keep workers for all later jobs.
    def fit_and_sum(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _sum_classifiers(map(fit_shard, _group_batches_by_shard(batches)))

    partial_sums = (
        repartition_by_key(shards, "shard")
        .sortWithinPartitions("shard")
        .mapInArrow(fit_and_sum, _CLASSIFIER_SCHEMA)
    )
    with small_arrow_batches(shards.sparkSession):
        totals = (
            partial_sums.repartition("contest")
            .mapInArrow(_sum_classifiers, _CLASSIFIER_SCHEMA)
            .collect()
        )
    return [
        CalibratedSvm(
            np.frombuffer(row.weights, np.float32) / n_shards,
            Sigmoid(row.slope / n_shards),
        )
        for row in sorted(totals)
    ]


def _group_batches_by_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup batches into one table per shard. The input must be sorted by ``shard``."""
    runs = (
        batch[start:end]
        for batch in batches
        for start, end in pairwise(arrays.run_bounds(batch["shard"].to_numpy()))
    )
    return (
        pa.Table.from_batches(group)
        for _, group in groupby(runs, lambda run: run["shard"][0].as_py())
    )


def _featurize_shard(rows: pa.Table) -> tuple[SparseFeatures, np.ndarray, np.ndarray]:
    """Deduplicate a shard and return its features, language labels and calibration holdout mask."""
    rows = rows.sort_by([("lang", "ascending"), ("hash", "ascending")])
    rows = rows.filter(
        arrays.run_start_mask(rows["lang"].to_numpy(), rows["hash"].to_numpy())
    )
    languages = rows["lang"].to_numpy()
    ranks = arrays.concat_ranges(0, np.diff(arrays.run_bounds(languages)))
    features = SparseFeatures.joined(
        [SparseFeatures.of(chunk["text"]) for chunk in slices(rows.to_batches())]
    )
    return features, languages, ranks % _CALIBRATION_FOLDS == _CALIBRATION_FOLDS - 1


def _fit_classifier(
    features: SparseFeatures,
    is_included: np.ndarray,
    is_positive: np.ndarray,
    is_holdout: np.ndarray,
    cost: float,
) -> CalibratedSvm:
    train_idx = np.flatnonzero(is_included & ~is_holdout)
    calib_idx = np.flatnonzero(is_included & is_holdout)
    weights = fit_svm(features.select(train_idx), is_positive[train_idx], cost)
    if len(np.unique(is_positive[calib_idx])) < 2:
        calib_idx = np.flatnonzero(is_included)
    # Mirror the margins to force a zero intercept, so the sigmoid and the SVM share the same decision boundary.
    margins = features.select(calib_idx).dot(weights)
    sigmoid = Sigmoid.fit(
        np.append(margins, -margins),
        np.append(is_positive[calib_idx], ~is_positive[calib_idx]),
    )
    return CalibratedSvm(weights, Sigmoid(max(sigmoid.slope, 0.0)))


def _sum_classifiers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum classifier weights and slopes within a partition, grouped by problem ID (the ``contest`` column)."""
    weights = defaultdict(lambda: np.zeros(N_FEATURES))
    slopes = defaultdict(float)
    for batch in batches:
        for row in batch.to_pylist():
            weights[row["contest"]] += np.frombuffer(row["weights"], np.float32)
            slopes[row["contest"]] += row["slope"]
    if weights:
        yield _classifiers_to_batch(weights.keys(), weights.values(), slopes.values())


def _classifiers_to_batch(
    problem_ids: Iterable[int], weights: Iterable[np.ndarray], slopes: Iterable[float]
) -> pa.RecordBatch:
    packed = [vector.astype(np.float32).tobytes() for vector in weights]
    return pa.record_batch(
        {
            "contest": pa.array(problem_ids, pa.int32()),
            "weights": packed,
            "slope": list(slopes),
        }
    )
