"""The array code that runs inside tasks, against plain Python."""

import io
import os
from bisect import bisect_left
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfrank.llm.common import arrays
from shelfrank.llm.common.calibration import Sigmoid
from shelfrank.llm.common.words import TokenizedTexts
from shelfrank.llm.decontamination import lcs_length
from shelfrank.llm.dedup import column_bwt
from shelfrank.llm.dedup.shingles import Banding, ShingleSets
from shelfrank.llm.lm import elias_fano, trie
from shelfrank.llm.neighbours import KdTree, chi_square_quantile, verify_candidates
from tests.llm.corpora import shingles, words

no_deadline_settings = settings(
    deadline=None, max_examples=60, derandomize=True, database=None
)
texts = st.lists(st.none() | st.text("aAbé語\x00 \n\t ", max_size=60), max_size=8)


@no_deadline_settings
@given(texts)
def test_words_and_their_hashes(texts):
    found = TokenizedTexts.of(pa.array(["sliced off", *texts], pa.string())[1:])
    expected = [word for text in texts for word in words(text)]
    assert [
        found.data[start:end].tobytes() for start, end in zip(found.starts, found.ends)
    ] == expected
    assert np.diff(found.bounds).tolist() == [len(words(text)) for text in texts]
    assert (
        len(set(zip(expected, found.hashes())))
        == len(set(found.hashes()))
        == len(set(expected))
    )


@no_deadline_settings
@given(st.lists(st.text("ab ", max_size=40), min_size=2, max_size=2))
def test_shingle_sets(texts):
    cut = TokenizedTexts.of(pa.array(texts))
    first, second = map(
        set,
        ShingleSets.of(cut.hashes(), cut.bounds[:-1], cut.bounds[1:], 5)
        .as_lists()
        .to_pylist(),
    )
    one, other = map(shingles, texts)
    assert (len(first), len(second), len(first & second)) == (
        len(one),
        len(other),
        len(one & other),
    )


@no_deadline_settings
@given(
    st.lists(
        st.tuples(st.integers(0, 3), st.integers(0, 2**62), st.integers(0, 2**40)),
        max_size=30,
    )
)
def test_lexical_order(rows):
    columns = list(np.array(rows, np.int64).reshape(-1, 3).T)
    assert arrays.lexical_argsort(columns).tolist() == sorted(
        range(len(rows)), key=rows.__getitem__
    )


@pytest.mark.parametrize("n_elements", [1, 3, 40, 900])
def test_stopping_early_does_not_change_a_superminhash_signature(n_elements):
    size = 16
    elements = arrays.mix64(np.arange(1, n_elements + 8, dtype=np.uint64))
    expected = [2**64] * size
    for element in elements[:n_elements]:
        slots = list(range(size))
        for rank, draw in enumerate(
            arrays.mix64(
                element + arrays.GOLDEN_GAMMA * np.arange(1, size + 1, dtype=np.uint64)
            ).tolist()
        ):
            picked = rank + ((draw >> 40) * (size - rank) >> 24)
            slots[rank], slots[picked] = slots[picked], slots[rank]
            expected[slots[rank]] = min(
                expected[slots[rank]], rank << 40 | draw % 2**40
            )
    assert (
        ShingleSets(elements, np.array([0, n_elements, len(elements)]))
        .superminhash(size)[0]
        .tolist()
        == expected
    )


def test_superminhash_is_unbiased_and_steadier_than_minhash():
    pairs = np.random.default_rng(1).integers(0, 2**63, (600, 80), dtype=np.uint64)
    first, second = (
        ShingleSets(part.ravel(), np.arange(601) * 70)
        for part in (pairs[:, :70], pairs[:, 10:])
    )
    plain = (first.minhash(128) == second.minhash(128)).mean(axis=1)
    better = (first.superminhash(128) == second.superminhash(128)).mean(axis=1)
    assert (plain.mean(), better.mean()) == pytest.approx((0.75, 0.75), abs=0.006)
    assert better.var() < 0.7 * plain.var()


def test_bands_are_tuned_to_the_wanted_recall():
    banding = Banding.tuned(0.75, 0.999, 80)
    assert banding == Banding(19, 4)
    assert banding.recall(0.75) >= 0.999 and banding.recall(0.2) < 0.05
    with pytest.raises(ValueError):
        Banding.tuned(0.1, 0.999, 4)


@no_deadline_settings
@given(st.lists(st.text("ab", min_size=20, max_size=20), min_size=1, max_size=12))
def test_columnwise_construction_sorts_the_suffixes_of_each_column(strings):
    columns = io.BytesIO()
    bwt = io.BytesIO()
    lcp = io.BytesIO()
    column_bwt.write_columns(
        np.frombuffer("".join(strings).encode(), np.uint8),
        np.arange(len(strings)) * 20,
        20,
        columns,
    )
    column_bwt.build(columns, len(strings), 6, bwt, lcp)
    for column, (order, common) in zip(
        range(19, -1, -1),
        column_bwt.recover_suffix_array(bwt, lcp, len(strings), 6),
        strict=True,
    ):
        suffixes = [strings[string][column:] for string in order]
        assert suffixes == sorted(string[column:] for string in strings)
        assert common.tolist() == [
            min(len(os.path.commonprefix(pair)), 6)
            for pair in zip(suffixes, [*suffixes[1:], ""])
        ]


@no_deadline_settings
@given(
    st.lists(
        st.integers(0, 40) | st.integers(0, 2**50), min_size=1, max_size=200
    ).map(sorted)
)
def test_elias_fano_access_and_successor(values):
    coded = elias_fano.EliasFano(elias_fano.encode(np.array(values)))
    assert coded[np.arange(len(values))].tolist() == values
    asked = [0, 2**60, *values, *(value + 1 for value in values)]
    positions, equal = coded.successor(np.array(asked))
    assert positions.tolist() == [bisect_left(values, value) for value in asked]
    assert equal.tolist() == [value in values for value in asked]


def test_the_trie_is_compact_and_finds_exactly_its_ngrams():
    draw = np.random.default_rng(2)
    grams, counts = np.unique(
        draw.zipf(1.3, (30_000, 3)) % 500, axis=0, return_counts=True
    )
    stored = trie.build(list(grams.T), counts, 0.5)
    assert stored.nbytes < 4 * len(counts)

    known = dict(zip(map(tuple, grams), counts))
    totals = Counter()
    for gram, count in known.items():
        totals[gram[:2]] += count
    asked = np.vstack([grams[::7], draw.integers(0, 520, (3_000, 3))])
    codes, backoffs = trie.Trie(stored).look_up(list(asked.T))
    expected = [
        (known[gram] - 0.5) / totals[gram[:2]] if gram in known else 0
        for gram in map(tuple, asked)
    ]
    assert trie.PROBABILITIES[codes] == pytest.approx(expected, rel=0.08)
    assert (backoffs != trie.CERTAIN).tolist() == [
        gram[:2] in totals for gram in map(tuple, asked)
    ]


@no_deadline_settings
@given(
    st.lists(st.integers(0, 4), max_size=80), st.lists(st.integers(0, 5), max_size=80)
)
def test_common_subsequence(pattern, text):
    row = [0] * (len(text) + 1)
    for word in pattern:
        above, row = row, [0]
        for place, other in enumerate(text):
            row.append(
                above[place] + 1 if word == other else max(row[-1], above[place + 1])
            )
    assert lcs_length(pattern, text) == row[-1]


def test_the_kd_tree_yields_all_points_nearest_first():
    points = np.random.default_rng(3).integers(-30, 30, (1_001, 4)).astype(np.float32)
    tree, order = KdTree.build(points)
    rows = np.concatenate([ring for ring, _, _ in tree.nearest_first(points[5])])
    assert sorted(rows) == list(range(len(points)))
    assert (np.diff(((points[order[rows]] - points[5]) ** 2).sum(axis=1)) >= 0).all()


def test_the_stopping_test_spares_most_of_a_clustered_shard():
    assert chi_square_quantile(0.95, 6) == pytest.approx(12.5916, abs=1e-4)
    draw = np.random.default_rng(4)
    vectors = (
        np.repeat(draw.normal(size=(100, 32)), 30, axis=0)
        + draw.normal(size=(3_000, 32)) / 5
    )
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    projections = draw.normal(size=(32, 8))
    tree, order = KdTree.build(units @ projections)
    reach = chi_square_quantile(0.98, 8)
    n_found = 0
    n_verified = 0
    for query in units[::30]:
        rows, _ = verify_candidates(
            tree, units[order], query, query @ projections, 5, reach
        )
        n_found += np.isin(np.argsort(-units @ query)[:5], order[rows]).sum()
        n_verified += len(rows)
    assert n_found >= 0.98 * 5 * 100
    assert n_verified < 0.1 * len(units) * 100


def test_platt_scaling_recovers_a_sigmoid():
    draw = np.random.default_rng(5)
    evidence = draw.normal(size=20_000)
    fitted = Sigmoid.fit(evidence, draw.random(20_000) < Sigmoid(2, -1)(evidence))
    assert (fitted.slope, fitted.intercept) == pytest.approx((2, -1), abs=0.1)
