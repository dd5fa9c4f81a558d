import numpy as np
import pyarrow as pa

from shelfrank.llm.common.words import PUNCTUATION, TokenizedTexts
from shelfrank.llm.decontamination import (
    benchmark_matches,
    lcs_length,
    drop_contaminated,
)
from shelfrank.llm.latent_space import LatentSpace, Passages
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    corpus,
    replace_words,
    generate_text,
    table,
)

BENCHMARK_SCHEMA = "item_id bigint, text string, answer string"


def test_matches_copies_and_paraphrases_but_not_clean_documents(spark):
    items = [generate_text(n, length) for n, length in enumerate([6, 40, 40, 150])]
    rows = [(n, item, "Forty two" if n == 2 else None) for n, item in enumerate(items)]
    benchmark = table(
        spark,
        [*rows, rows[0], (7, None, None), (8, "", ""), (9, "two words", None)],
        BENCHMARK_SCHEMA,
    )
    paraphrases = [replace_words(item, range(0, 40, 3)) for item in items[1:3]]
    cases = {
        items[0]: (0, True),
        items[1].replace(" ", ",\n").replace("a", "A"): (1, True),
        f"{generate_text(50, 120_000)} {items[3]}": (3, True),
        paraphrases[0]: (1, True),
        f"{paraphrases[1]} It is forty-two.": (2, True),
        f"{paraphrases[1]} It is forty-one.": (2, False),
        " ".join(items[1].split()[:24]): (1, True),
        replace_words(" ".join(items[1].split()[:24]), [12]): (1, False),
        " ".join(reversed(items[1].split())): None,
    }
    texts = [
        f"{generate_text(100 + n, 37 + n)} {case} {generate_text(200 + n, 50)}"
        for n, case in enumerate(cases)
    ]
    documents = corpus(
        spark,
        [*texts, *(generate_text(300 + n, 200) for n in range(40)), *EDGE_CASE_TEXTS],
    )
    matches = sorted(
        (row.doc_id, row.item_id, row.contaminated)
        for row in benchmark_matches(documents, benchmark).collect()
    )
    assert matches == [
        (doc_id, *expected)
        for doc_id, expected in enumerate(cases.values())
        if expected
    ]


def test_non_ascii_items_and_answers_match_case_insensitively(spark):
    items = [
        generate_text(n, 40, letters)
        for n, letters in enumerate(["aéèñöüçk", "straßenı", "αβγδεσς", "абвгдеж"])
    ]
    rows = [
        (0, items[0], None),
        (1, items[1], None),
        (2, items[2].upper(), None),
        (3, items[3], "Süße Äpfel"),
    ]
    cases = [
        items[0].upper(),
        items[1].upper(),
        items[2],
        f"{replace_words(items[3], range(0, 40, 3))} süße äpfel".upper(),
    ]
    texts = [
        f"{generate_text(100 + n, 37)} {case} {generate_text(200 + n, 50)}"
        for n, case in enumerate(cases)
    ]
    documents = corpus(
        spark, [*texts, *(generate_text(300 + n, 200) for n in range(40))]
    )
    matches = (
        benchmark_matches(documents, table(spark, rows, BENCHMARK_SCHEMA))
        .where("contaminated")
        .collect()
    )
    assert sorted((row.doc_id, row.item_id, row.overlap) for row in matches) == [
        (n, n, overlap) for n, overlap in enumerate([1, 1, 1, 26 / 40])
    ]


def test_long_exact_match_contaminates_regardless_of_item_length(spark):
    items = [generate_text(n, length) for n, length in enumerate([59, 150, 900])]
    spans = [(0, 0, 44), (1, 30, 70), (2, 411, 13), (2, 411, 12)]
    excerpts = [
        " ".join(items[item_id].split()[start : start + length])
        for item_id, start, length in spans
    ]
    texts = [
        f"{generate_text(100 + n, 37)} {excerpt} {generate_text(200 + n, 50)}"
        for n, excerpt in enumerate(excerpts)
    ]
    split_excerpt = excerpts[2].split(" ", 1)
    documents = corpus(
        spark,
        [*texts, *split_excerpt, *(generate_text(300 + n, 200) for n in range(40))],
    )
    benchmark = table(
        spark, [(n, item, None) for n, item in enumerate(items)], BENCHMARK_SCHEMA
    )
    matches = benchmark_matches(documents, benchmark).collect()
    assert sorted(
        (row.doc_id, row.item_id, row.overlap, row.contaminated) for row in matches
    ) == [
        (n, n, lcs_length(item.split(), texts[n].split()) / len(item.split()), True)
        for n, item in enumerate(items)
    ]


def test_same_topic_passages_are_similar_without_word_overlap(spark):
    rng = np.random.default_rng(0)
    topics = [generate_text(n, 30).split() for n in range(4)]
    texts = [" ".join(rng.choice(topics[n % 4], 32)) for n in range(200)]
    space = LatentSpace.fit([corpus(spark, texts)], rank=4, power_iterations=1)
    queries = TokenizedTexts.of(
        pa.array(
            [" ".join(tokens) for tokens in (topics[0][:15], topics[0][15:], topics[1])]
        ),
        PUNCTUATION,
    )
    vectors = space.vectors(Passages.of(queries.hashes(), queries.bounds, 2))
    anchor, same_topic, other_topic = vectors / np.linalg.norm(
        vectors, axis=1, keepdims=True
    )
    assert anchor @ same_topic > 0.95 and abs(anchor @ other_topic) < 0.2


def test_drop_contaminated_handles_empty_tables(spark):
    assert (
        drop_contaminated(
            corpus(spark, []), table(spark, [], BENCHMARK_SCHEMA)
        ).collect()
        == []
    )
    assert (
        drop_contaminated(
            corpus(spark, ["some text"]),
            table(spark, [], "item_id bigint, text string"),
        ).count()
        == 1
    )
