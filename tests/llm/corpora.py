"""Small synthetic corpora for the tests."""

import random
import re
from collections import Counter
from collections.abc import Iterable
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.sources.workspace import materialize

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "id",
    "key",
    "count",
    "size",
    "spans",
    "rest",
    "prediction",
    "language",
    "rank",
    "start",
    "block",
    "row",
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n ",
    "one",
    "One",
    "two words",
    "1234 5678 !!!",
    "\x00 nul\x00",
    "İß 語 🙂 x",
]


def generate_text(
    seed: int, n_words: int, letters: str = "abcdefghiklmnoprstuvé"
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(3, 9))) for _ in range(n_words)
    )


def replace_words(text: str, positions: Iterable[int], tag: object = "") -> str:
    tokens = text.split(" ")
    for position in positions:
        tokens[position] = f"x{tag}y{position}"
    return " ".join(tokens)


def words(text: str | None) -> list[bytes]:
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())


def corpus(
    spark: SparkSession, texts: dict[int, str | None] | list[str | None]
) -> DataFrame:
    """Build documents with conflicting extra columns, adding an exact and a null-ID duplicate of the first row."""
    rows = list(texts.items() if isinstance(texts, dict) else enumerate(texts))
    rows += [row for doc_id, text in rows[:1] for row in ((doc_id, text), (None, text))]
    return table(spark, rows, "doc_id bigint, text string")


def table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Materialize the rows as two files, with extra columns that conflict with internal column names."""
    extra_columns = {name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES}
    return materialize(
        spark.createDataFrame(
            spark.sparkContext.parallelize(rows, 2), schema
        ).withColumns(extra_columns)
    )


def shingles(text: str | None) -> set[tuple]:
    tokens = words(text)
    return {
        tuple(tokens[start : start + 5])
        for start in range(max(len(tokens) - 4, bool(tokens)))
    }


def brute_force_duplicate_groups(texts: dict) -> dict:
    """Map each key to the smallest key in its connected component, linking texts with Jaccard similarity >= 0.75."""
    shingle_sets, groups = {key: shingles(text) for key, text in texts.items()}, {
        key: key for key in texts
    }
    for a, b in (
        (a, b) for a in shingle_sets for b in shingle_sets if a < b and shingle_sets[a]
    ):
        if 4 * len(shingle_sets[a] & shingle_sets[b]) >= 3 * len(
            shingle_sets[a] | shingle_sets[b]
        ):
            low, high = sorted((groups[a], groups[b]))
            groups = {
                key: low if group == high else group for key, group in groups.items()
            }
    return groups


def brute_force_remove_repeats(texts: list[str | None], length: int) -> list[tuple]:
    """Remove all repeated substrings. Return (doc ID, retained bytes, removed byte count, span count) per text."""
    contents = [(text or "").encode() for text in texts]
    counts = Counter(
        data[start : start + length]
        for data in contents
        for start in range(len(data) - length + 1)
    )
    rows = []
    for doc_id, data in enumerate(contents):
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if counts[data[start : start + length]] > 1:
                removal_mask[start : start + length] = b"\1" * length
        retained_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        rows.append(
            (
                doc_id,
                retained_bytes,
                sum(removal_mask),
                sum(is_removed for is_removed, _ in groupby(removal_mask)),
            )
        )
    return rows
