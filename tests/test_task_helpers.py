"""The NumPy helpers that run inside tasks."""

from types import SimpleNamespace

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfrank.functions.matrices import find_top_k_matches, normalize_rows
from shelfrank.functions.sentence_model import SentenceModel


@settings(max_examples=60, deadline=None, derandomize=True, database=None)
@given(
    seed=st.integers(0, 10**6),
    n_items=st.integers(1, 900),
    noise=st.sampled_from([0.0, 1e-7, 1e-5, 1.0]),
)
def test_best_matches_equal_a_full_sort_despite_ties_and_zero_vectors(
    seed, n_items, noise
):
    random = np.random.default_rng(seed)
    items, queries = (
        normalize_rows(random.integers(-1, 2, (n, 3)) + noise * random.random((n, 3)))
        for n in (n_items, 9)
    )
    ids = random.permutation(n_items) - 2**40
    depths = random.integers(1, 40, len(queries))
    query_rows, item_rows, cosines = find_top_k_matches(queries, depths, items, ids)
    for row, exact in enumerate(queries @ items.T):
        expected = np.lexsort((ids, -exact.round(6)))[: depths[row]]
        assert item_rows[query_rows == row].tolist() == expected.tolist()
        np.testing.assert_allclose(
            cosines[query_rows == row], exact[expected], atol=1e-12
        )


def test_a_text_longer_than_the_window_is_encoded_whole():
    tokenizers = pytest.importorskip("tokenizers")
    tokenizer = tokenizers.Tokenizer(
        tokenizers.models.WordLevel({"?": 0, "a": 1, "b": 2}, "?")
    )
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.Whitespace()
    one_hot_network = SimpleNamespace(
        get_inputs=lambda: [SimpleNamespace(name="input_ids")],
        run=lambda _, given: [np.eye(3)[given["input_ids"]]],
    )
    vectors = SentenceModel(one_hot_network, tokenizer, tokens_per_window=4)(
        ["a " * 9 + "b", "", "b"]
    )
    np.testing.assert_allclose(vectors, [[0, 0.9, 0.1], [0, 0, 0], [0, 0, 1]])
