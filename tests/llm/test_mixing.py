import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shelfrank.llm.mixing import mix_sources, permute_index
from tests.llm.corpora import EDGE_CASE_TEXTS, table, words

SCHEMA = "doc_id bigint, text string, source string"
SOURCES = ["hot", "hot", "hot", "", "B", "a", "é", None]


def documents(spark):
    texts = [
        " \n".join(f"{n}-{position}" for position in range(n * 7 % 90))
        for n in range(80)
    ] + EDGE_CASE_TEXTS
    rows = [(n, text, SOURCES[n % 8]) for n, text in enumerate(texts)] + [
        (100, None, "mute"),
        (101, "w " * 9_000, "hot"),
    ]
    return rows, table(spark, [*rows, rows[1], (None, "no id", "hot")], SCHEMA)


def brute_force_targets(source_sizes: dict) -> dict:
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {
        source: (3, 1, 2)[index % 3] for index, source in enumerate(sorted_sources)
    }
    targets = {}
    while True:
        tokens_per_weight = (
            1.5 * sum(source_sizes.values()) - sum(targets.values())
        ) / sum(weights.values())
        capped_sources = [
            source
            for source in weights
            if tokens_per_weight * weights[source] > 2 * source_sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: tokens_per_weight * weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 2 * source_sizes[source]
            del weights[source]


def test_each_source_meets_token_target_regardless_of_partitioning(spark):
    rows, df = documents(spark)
    usage = sorted(
        mix_sources(df, block_tokens=16, blocks_per_shard=50).usage().collect()
    )
    assert [(row.doc_id, row.size) for row in usage] == [
        (doc_id, len(words(text))) for doc_id, text, _ in rows
    ]
    source_sizes = Counter()
    sampled_tokens = Counter()
    for row in usage:
        source_sizes[row.source] += row.size
        sampled_tokens[row.source] += row.taken
    targets = brute_force_targets(source_sizes)
    for row in usage:
        assert (row.source_size, row.target) == (
            source_sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert (
            row.taken <= 2 * row.size
            and abs(sampled_tokens[row.source] - row.target) <= 0.5
        )
    assert (
        sorted(
            mix_sources(df.repartition(5), block_tokens=16, blocks_per_shard=50)
            .usage()
            .collect()
        )
        == usage
    )


def test_blocks_are_full_and_shards_are_mixed_without_python_udfs(spark, capsys):
    rows, df = documents(spark)
    blocks = mix_sources(
        df, {"a": 1, None: 1}, budget=0.1, block_tokens=8, blocks_per_shard=40
    ).blocks()
    blocks.explain()
    assert not re.search("Python|Pandas|Arrow", capsys.readouterr().out)
    blocks = blocks.collect()
    assert all(len(words(block.text)) == block.n_tokens <= 8 for block in blocks)
    assert sum(block.n_tokens < 8 for block in blocks) <= 4
    for shard in {block.shard for block in blocks}:
        shard_blocks = [block for block in blocks if block.shard == shard]
        assert sorted(block.place for block in shard_blocks) == list(
            range(len(shard_blocks))
        )
        assert {block.source for block in shard_blocks} == {"a", None}
    token_counts = Counter(word for block in blocks for word in words(block.text))
    assert set(token_counts) == {
        word
        for _, text, source in rows
        if source in ("a", None)
        for word in words(text)
    }
    assert set(token_counts.values()) == {1, 2}


def test_index_shuffle_is_a_permutation(spark):
    index_df = spark.createDataFrame(
        [(n, index) for n in (1, 2, 97, 256) for index in range(n)],
        "n bigint, i bigint",
    )
    rows = index_df.select(
        "n", "i", permute_index(F.col("i"), F.col("n"), F.lit(7)).alias("j")
    ).collect()
    assert sorted((row.n, row.j) for row in rows) == sorted(
        (row.n, row.i) for row in rows
    )
    assert sum(row.i == row.j for row in rows) < 12


def test_empty_corpus_produces_empty_mix(spark):
    mix = mix_sources(table(spark, [], SCHEMA))
    assert mix.usage().collect() == mix.excerpts().collect() == []
