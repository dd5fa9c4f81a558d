"""Cutting byte ranges out of documents."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.common import arrays
from shelfrank.llm.common.documents import deduplicate_by_id, unique_column_name
from shelfrank.llm.common.words import slices

SPAN_SCHEMA = "doc_id bigint, start int, end int"
_REMOVAL_SCHEMA = (
    "kept binary, n_removed bigint, removed array<struct<start int, end int>>"
)


def cut_spans(
    documents: DataFrame, spans: DataFrame, whole_characters: bool = False
) -> DataFrame:
    """Cut ``SPANS``, which count UTF-8 bytes and may overlap, out of the texts. A null text is empty.

    Sets three columns and leaves all others: the bytes ``kept``, ``n_removed``, and the maximal runs ``removed``.
    With ``whole_characters``, a character that loses a byte goes altogether, so that what is kept is valid text.
    """
    own = unique_column_name(documents, "spans")
    packed = F.shiftleft(F.col("start").cast("bigint"), 32) + F.col("end")
    by_document = spans.groupBy("doc_id").agg(F.collect_list(packed).alias(own))
    marked = deduplicate_by_id(documents).join(by_document, "doc_id", "left")

    @F.arrow_udf(_REMOVAL_SCHEMA)
    def cut(texts: pa.Array, cuts: pa.Array) -> pa.Array:
        parts = slices([pa.record_batch({"text": texts, "spans": cuts})])
        return pa.concat_arrays(
            [
                _cut_span_batch(part["text"], part["spans"], whole_characters)
                for part in parts
            ]
        )

    text = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    touched = F.col(own).isNotNull()
    result = F.col(own)
    columns = {
        "kept": F.when(result["n_removed"] > 0, result["kept"]).otherwise(text),
        "n_removed": result["n_removed"],
        "removed": result["removed"],
    }
    # Marked so, it is not computed a second time for a later filter on its result.
    return (
        marked.withColumn(own, cut.asNondeterministic()(F.when(touched, text), own))
        .withColumns(columns)
        .drop(own)
    )


def remove_spans_from_text(documents: DataFrame, spans: DataFrame) -> DataFrame:
    """The documents with the spans cut out of their ``text``, and without those that lose all but white space."""
    packed = documents.select(
        "doc_id", "text", F.struct(documents.colRegex("`(?!text$).*`")).alias("rest")
    )
    cut = cut_spans(packed, spans, whole_characters=True)
    text = F.when(F.col("n_removed") > 0, F.col("kept").cast("string")).otherwise(
        F.col("text")
    )
    left = cut.withColumn("text", text).where(
        (F.col("n_removed") == 0) | F.col("text").rlike(r"\S")
    )
    return left.select(
        [
            name if name == "text" else F.col("rest")[name].alias(name)
            for name in documents.columns
        ]
    )


def _cut_span_batch(
    texts: pa.Array, spans: pa.Array, whole_characters: bool
) -> pa.Array:
    data, text_bounds = arrays.from_binary(texts)
    packed, span_bounds = arrays.from_list_array(spans)
    owner = arrays.owners(span_bounds)
    starts, ends = np.sort(text_bounds[owner] + (packed >> 32)), np.sort(
        text_bounds[owner] + (packed & 0xFFFFFFFF)
    )
    if whole_characters:
        continues = np.append(data >> 6 == 0b10, False)
        continues[text_bounds] = False
        for _ in range(3):
            starts, ends = starts - continues[starts], ends + continues[ends]

    opens = arrays.run_start_mask(owner)
    opens[1:] |= starts[1:] > ends[:-1]
    starts, ends, owner = starts[opens], ends[np.roll(opens, -1)], owner[opens]
    run_bounds = np.searchsorted(owner, np.arange(len(text_bounds)))
    n_removed = arrays.list_sums(ends - starts, run_bounds)

    edges = np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [len(data)]])
    stays = np.repeat(np.arange(len(edges) - 1) % 2 == 0, np.diff(edges))
    kept = arrays.to_binary(
        data[stays], text_bounds - arrays.lengths_to_bounds(n_removed)
    )
    in_text = [(at - text_bounds[owner]).astype(np.int32) for at in (starts, ends)]
    removed = arrays.to_list_array(
        pa.StructArray.from_arrays(in_text, ["start", "end"]), run_bounds
    )
    return pa.StructArray.from_arrays(
        [kept, n_removed, removed], ["kept", "n_removed", "removed"]
    )
