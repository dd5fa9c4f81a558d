"""Tests for document, paragraph and substring deduplication against brute-force references."""

import random
from collections import Counter
from itertools import groupby

import pytest

from shelfrank.llm.dedup.near_duplicates import (
    drop_near_duplicates,
    near_duplicate_groups,
)
from shelfrank.llm.dedup.paragraphs import (
    embedded_repeats,
    paragraph_clusters,
    repeated_passages,
)
from shelfrank.llm.dedup.repeats import repeated_spans
from shelfrank.llm.dedup.spans import SPAN_SCHEMA, cut_spans, remove_spans_from_text
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    brute_force_remove_repeats,
    brute_force_duplicate_groups,
    corpus,
    replace_words,
    generate_text,
    shingles,
)


def make_near_duplicate_texts() -> list[str | None]:
    """Build exact duplicates, a transitive chain, near-threshold variants, partial overlaps and borderline pairs."""
    rng = random.Random(0)
    base = generate_text(1, 100)
    passage = generate_text(2, 60)
    chain = [
        " ".join(generate_text(3, 200).split()[start : start + 100])
        for start in range(0, 100, 10)
    ]
    variants = [
        replace_words(base, rng.sample(range(100), rng.randint(1, 4)), n % 3)
        for n in range(60)
    ]
    overlapping = [f"{passage} {generate_text(100 + n, 8 + n)}" for n in range(30)]
    borderline = [
        generate_text(4, 79),
        generate_text(4, 104),
        generate_text(5, 78),
        generate_text(5, 104),
    ]
    texts = [
        *[generate_text(6, 30)] * 25,
        generate_text(6, 30).replace("a", "A").replace(" ", "\t"),
        *chain,
        *variants,
        *overlapping,
        *borderline,
    ]
    rng.shuffle(texts)
    return [*texts, "a a a a a", "a a a a a a a", *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]


@pytest.mark.parametrize("large", [False, True])
def test_near_duplicate_groups_match_brute_force(spark, request, large):
    if large:
        request.getfixturevalue("at_scale")
    long_text = generate_text(7, 30_000)
    texts = {
        (n - 50) * 2**40: text
        for n, text in enumerate(
            [
                *make_near_duplicate_texts(),
                long_text,
                replace_words(long_text, range(0, 30_000, 90)),
            ]
        )
    }
    groups = brute_force_duplicate_groups(texts)
    expected = [
        (doc_id, len(shingles(text)), groups[doc_id], groups[doc_id] == doc_id)
        for doc_id, text in texts.items()
    ]
    assert (
        sorted(map(tuple, near_duplicate_groups(corpus(spark, texts)).collect()))
        == expected
    )


def test_paragraph_clusters_match_brute_force(spark):
    lines = [line for line in make_near_duplicate_texts() if line and "\n" not in line]
    texts = [
        *("\n".join(lines[start : start + 4]) for start in range(0, len(lines), 4)),
        *EDGE_CASE_TEXTS,
    ]
    paragraphs = {}
    for doc_id, text in enumerate(texts):
        start = 0
        for is_long, line_group in groupby(
            (text or "").split("\n"), lambda line: len(line.split()) >= 20
        ):
            for paragraph in line_group if is_long else ["\n".join(line_group)]:
                if len(paragraph.split()) >= (1 if paragraph == text else 20):
                    paragraphs[doc_id, start] = paragraph
                start += len(paragraph.encode()) + 1
    groups = brute_force_duplicate_groups(paragraphs)
    group_sizes = Counter(groups.values())

    actual = paragraph_clusters(corpus(spark, texts)).collect()
    representatives = {
        row.cluster: (row.doc_id, row.start) for row in actual if row.kept
    }
    assert {
        (row.doc_id, row.start): representatives[row.cluster] for row in actual
    } == {
        paragraph_key: group
        for paragraph_key, group in groups.items()
        if group_sizes[group] > 1
    }
    assert all(
        texts[row.doc_id].encode()[row.start : row.end].decode()
        == paragraphs[row.doc_id, row.start]
        for row in actual
    )


def test_removes_duplicate_short_line_blocks_but_keeps_isolated_boilerplate(spark):
    verse = "\n".join(generate_text(n, 8) for n in range(4))
    note = f"{generate_text(4, 3)}\n\n{generate_text(5, 4)}"
    boilerplate = generate_text(6, 8)
    boilerplate_texts = [
        f"{boilerplate}\n{generate_text(10 + n, 30)}\n{boilerplate}\n{generate_text(20 + n, 30)}\n{boilerplate}"
        for n in range(2)
    ]
    documents = corpus(
        spark,
        [
            verse,
            verse,
            note,
            note,
            f"{generate_text(7, 30)}\n{verse}\n{generate_text(8, 30)}",
            *boilerplate_texts,
        ],
    )
    deduplicated = (
        cut_spans(documents, repeated_passages(documents))
        .where("n_removed > 0")
        .collect()
    )
    removed = {
        row.doc_id: [
            row.text.encode()[start:end].decode() for start, end in row.removed
        ]
        for row in deduplicated
    }
    assert removed == {1: [verse], 3: [note], 4: [verse]}


def test_keeps_only_first_occurrence_of_embedded_passage(spark, at_scale):
    passage = generate_text(1, 50)
    boilerplate = generate_text(2, 39)
    texts = [
        f"{generate_text(10 + n, 30 + n)} {passage if n < 30 else boilerplate} {generate_text(100 + n, 200)}"
        for n in range(40)
    ]
    documents = corpus(
        spark, [*texts, f"{generate_text(3, 100_000)} {passage}", *EDGE_CASE_TEXTS]
    )
    deduplicated = (
        cut_spans(documents, embedded_repeats(documents))
        .where("n_removed > 0")
        .collect()
    )
    assert sorted(row.doc_id for row in deduplicated) == [*range(1, 30), 40]
    for row in deduplicated:
        (removed,) = (
            row.text.encode()[start:end].decode() for start, end in row.removed
        )
        assert removed == passage


def test_removes_whole_repeated_passage_despite_earlier_partial_match(spark):
    passage = generate_text(1, 58)
    other_passage = generate_text(2, 65)
    excerpt = " ".join(passage.split()[4:54])
    texts = [
        f"{generate_text(3, 20)} {excerpt} {generate_text(4, 20)}",
        f"{passage} {generate_text(5, 20)}",
        f"{generate_text(6, 20)} {passage}",
        passage,
    ]
    documents = corpus(
        spark,
        [
            *texts,
            f"{other_passage} {generate_text(7, 5)} {other_passage} {generate_text(8, 5)}",
        ],
    )
    deduplicated = cut_spans(documents, embedded_repeats(documents)).collect()
    removed = {
        row.doc_id: [
            row.text.encode()[start:end].decode() for start, end in row.removed
        ]
        for row in deduplicated
    }
    assert removed == {
        0: [],
        1: [excerpt],
        2: [passage],
        3: [passage],
        4: [other_passage],
    }


@pytest.mark.parametrize(("length", "large"), [(200, False), (200, True), (12, False)])
def test_repeated_spans_match_brute_force(spark, request, length, large):
    if large:
        request.getfixturevalue("at_scale")
    rng = random.Random(1)
    base = generate_text(1, 300)
    ascii_text = generate_text(2, 400, "abcdefgh")
    texts = [
        generate_text(3, 100),
        base,
        base,
        *(replace_words(base, rng.sample(range(300), 4), n) for n in range(5)),
        *(
            f"{generate_text(10 + n, 30)}{ascii_text[n : 230 + 2 * n]}{generate_text(50 + n, 30)}"
            for n in range(30)
        ),
        *(
            f"{delimiter}{ascii_text[500:699]}{delimiter}{ascii_text[800:1000]}{delimiter}"
            for delimiter in "12"
        ),
        *(ascii_text[1200:1320], ascii_text[1320:1440], ascii_text[1200:1440]),
        *("z" * 200, "y" * 201, "xw" * 400, "é" * 150, ascii_text[1500:1750] * 2),
        "".join(rng.choices("01", k=3_000)),
        generate_text(4, 30_000) + base[100:700] + generate_text(5, 100),
        *EDGE_CASE_TEXTS,
    ]
    documents = corpus(spark, texts)
    deduplicated = cut_spans(documents, repeated_spans(documents, length)).collect()
    actual = sorted(
        (row.doc_id, bytes(row.kept), row.n_removed, len(row.removed))
        for row in deduplicated
    )
    assert actual == brute_force_remove_repeats(texts, length)


def test_span_removal_preserves_character_boundaries_and_other_columns(spark):
    documents = corpus(spark, ["aé語b", "gone ", None, "", "stays"])
    spans = spark.createDataFrame(
        [(0, 2, 3), (0, 3, 4), (1, 0, 4), (1, 1, 2)], SPAN_SCHEMA
    )
    result_df = remove_spans_from_text(documents, spans)
    assert result_df.columns == documents.columns
    assert {row.doc_id: (row.text, row.spans) for row in result_df.collect()} == {
        doc_id: (text, "extra")
        for doc_id, text in {0: "ab", 2: None, 3: "", 4: "stays"}.items()
    }


@pytest.mark.parametrize(
    "operator", [drop_near_duplicates, repeated_passages, repeated_spans]
)
def test_empty_corpus_returns_no_rows(spark, operator):
    assert operator(corpus(spark, [])).collect() == []
