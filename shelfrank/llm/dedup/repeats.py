"""Exact detection of duplicate byte substrings of a given length in a corpus, using suffix arrays.

A corpus-wide suffix array does not fit on one machine, so identical windows are co-located first. A window's anchor
is its minimizer: the substring of a fixed shorter length with the smallest hash. Identical windows have the same
anchor at the same offset. Adjacent windows usually share an anchor, so they are shuffled together as one segment.

1. Shuffle only the anchor hashes. A segment with a unique anchor contains no duplicates and is never shuffled.
2. Partition the remaining segments by anchor and align them on it. Each task builds their Burrows-Wheeler transform
   and longest common prefix (LCP) arrays on disk (``column_bwt``) and scans them for duplicates. Hashes are used only
   for partitioning; matches are determined by comparing bytes.
3. Handle hot anchors, which are too frequent for one task, by recursing on their segments as a separate corpus with
   longer, more selective anchors. In the limit, the anchor is the entire window.
"""

import tempfile
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.common import arrays, parcels
from shelfrank.llm.common.documents import encode_documents, total_bytes
from shelfrank.llm.common.parcels import Batches
from shelfrank.llm.common.staging import staged_result
from shelfrank.llm.common.words import slices
from shelfrank.llm.dedup import column_bwt
from shelfrank.llm.dedup.spans import SPAN_SCHEMA
from shelfrank.operators.lookup import Lookup
from shelfrank.sources.workspace import materialize, materialize_with_stats

PIECES_PER_COLLECTION = 1 << 15
MIN_LENGTH, MAX_LENGTH = 8, 1 << 12
_WINDOWS_PER_STEP = 1 << 16
_LOCATION_BYTES = 24
# A location (the ``place`` column) packs a segment's start, its window count, and its anchor's offset from the start.
_LOCATION_DTYPE = np.dtype([("lead", "<i2"), ("n_windows", "<i2"), ("start", "<i4")])
_LOCATION_SCHEMA = "key bigint, doc_id bigint, place bigint"


@staged_result
def repeated_spans(documents: DataFrame, length: int = 200) -> DataFrame:
    """Return spans (``SPAN_SCHEMA``) covering exactly the duplicated substrings of ``length`` UTF-8 bytes.

    All occurrences are included: the first one, those within the same document, and overlapping ones. Substrings never
    cross document boundaries. Null texts and texts shorter than ``length`` produce no spans. Rows with a null ID are
    dropped, and the rest are deduplicated by ID.
    """
    if not MIN_LENGTH <= length <= MAX_LENGTH:
        raise ValueError(
            f"the length must lie between {MIN_LENGTH} and {MAX_LENGTH} bytes"
        )
    return _find_duplicate_spans(
        encode_documents(documents),
        _Windows(length, anchor=max(MIN_LENGTH, length // 3)),
    )


def _find_duplicate_spans(texts: DataFrame, windows: "_Windows") -> DataFrame:
    n_segments = total_bytes(texts) * 2 / (windows.slack + 2)
    candidates = parcels.find_duplicate_key_rows(
        texts, windows.places, _LOCATION_SCHEMA, n_segments * _LOCATION_BYTES
    )
    candidates, n_candidates, _ = materialize_with_stats(candidates)
    hot_keys = Lookup(
        candidates.groupBy("key").count().where(F.col("count") > PIECES_PER_COLLECTION),
        "key",
    )
    if not hot_keys.max_rows:
        return _spans_by_suffix_arrays(texts, candidates, n_candidates, windows)
    candidates = hot_keys.join(
        candidates.withColumn("spot", F.xxhash64("doc_id", "place")),
        "spot",
        "left",
        sizes=hot_keys.rows,
    )
    non_skewed_spans = _spans_by_suffix_arrays(
        texts, candidates.where("count IS NULL"), n_candidates, windows
    )
    return non_skewed_spans.union(
        _spans_by_longer_anchors(texts, candidates.where("count IS NOT NULL"), windows)
    )


def _spans_by_suffix_arrays(
    texts: DataFrame, locations: DataFrame, n_locations: int, windows: "_Windows"
) -> DataFrame:
    n_partitions = parcels.estimate_partition_count(
        texts.sparkSession, n_locations * (windows.length + windows.slack)
    )

    def pack_segments(batches: Batches) -> Batches:
        for segments in parcels.coalesce_batches(windows.pieces(batches)):
            segments = segments.sort_by("key")
            yield parcels.pack_by_partition(
                segments, segments["key"].to_numpy() % n_partitions
            )

    packed = texts.join(_group_by_document(locations), "doc_id").mapInArrow(
        pack_segments, parcels.PACKED_BATCH_SCHEMA
    )
    return parcels.apply_per_partition(
        packed, n_partitions, windows.repeats, SPAN_SCHEMA
    )


def _spans_by_longer_anchors(
    texts: DataFrame, locations: DataFrame, windows: "_Windows"
) -> DataFrame:
    """Find duplicate spans for hot anchors by recursing on the distinct segments with a longer anchor.

    A segment that has an exact duplicate is reported in full.
    """
    matched_texts = Lookup(_group_by_document(locations), "doc_id").fetch(texts)
    segments = matched_texts.mapInArrow(
        windows.pieces, f"{_LOCATION_SCHEMA}, text binary"
    )
    segments = materialize(
        segments.select(
            "doc_id", F.shiftright("place", 32).cast("int").alias("origin"), "text"
        )
    )
    contents = Lookup(
        segments.groupBy("text")
        .count()
        .withColumn("content", F.monotonically_increasing_id()),
        "text",
    )
    segments = contents.join(
        segments.withColumn("spot", F.xxhash64("doc_id", "origin")),
        "spot",
        sizes=contents.rows,
    )

    distinct_segments = contents.rows.select(F.col("content").alias("doc_id"), "text")
    refined_windows = replace(windows, anchor=windows.length - windows.slack // 10)
    local_spans = _find_duplicate_spans(distinct_segments, refined_windows).toDF(
        "content", "start", "end"
    )
    spans = (
        segments.where("count = 1")
        .join(local_spans, "content")
        .selectExpr("doc_id", "origin + start", "origin + end")
    )
    return spans.union(
        segments.where("count > 1").selectExpr(
            "doc_id", "origin", "origin + length(text)"
        )
    )


def _group_by_document(locations: DataFrame) -> DataFrame:
    return locations.groupBy("doc_id").agg(F.collect_list("place").alias("places"))


@dataclass(frozen=True)
class _Windows:
    """Executor-side operations on sliding windows of ``length`` bytes with anchors of ``anchor`` bytes."""

    length: int
    anchor: int

    @property
    def slack(self) -> int:
        """Maximum number of bytes a window can extend on either side of its anchor."""
        return self.length - self.anchor

    def places(self, batches: Batches) -> Batches:
        """Group each text's windows into segments and yield their locations and anchor hashes."""
        for batch in slices(batches):
            data, bounds = arrays.from_binary(batch["text"])
            for offset in range(0, len(data) - self.length + 1, _WINDOWS_PER_STEP):
                anchors = self._anchors(
                    data[offset : offset + _WINDOWS_PER_STEP + self.length - 1]
                )
                edges = np.concatenate(
                    [
                        arrays.run_bounds(anchors) + offset,
                        bounds,
                        bounds - self.length + 1,
                    ]
                )
                edges = np.unique(edges.clip(offset, offset + len(anchors)))
                text_idx = np.searchsorted(bounds, edges[:-1], "right") - 1
                in_bounds = edges[:-1] + self.length <= bounds[text_idx + 1]
                starts = edges[:-1][in_bounds]
                text_idx = text_idx[in_bounds]

                locations = np.empty(len(starts), _LOCATION_DTYPE)
                locations["lead"] = anchors[starts - offset] - (starts - offset)
                locations["n_windows"], locations["start"] = (
                    np.diff(edges)[in_bounds],
                    starts - bounds[text_idx],
                )
                yield self._described(
                    data, starts, batch["doc_id"].to_numpy()[text_idx], locations
                )

    def _anchors(self, data: np.ndarray) -> np.ndarray:
        """Return the start offset of each window's anchor."""

        def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            return ((left ^ (left >> 15)) + right) * np.uint32(
                arrays.GOLDEN_GAMMA >> np.uint64(32)
            )

        four_grams = np.ndarray(len(data) - 3, "<u4", data, strides=(1,)).copy()
        hashes = arrays.rolling_reduce(
            combine_hashes(four_grams, np.uint32(1)), self.anchor - 3, combine_hashes
        )
        return arrays.rolling_argmin(hashes, self.slack + 1)

    def _described(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        doc_ids: np.ndarray,
        locations: np.ndarray,
    ) -> pa.RecordBatch:
        eight_grams = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
        offsets = np.minimum(np.arange(0, self.anchor, 8), self.anchor - 8)
        keys = arrays.row_hashes(
            eight_grams[(starts + locations["lead"])[:, None] + offsets]
        )
        return pa.record_batch(
            {
                "key": keys.view(np.int64),
                "doc_id": doc_ids,
                "place": locations.view(np.int64),
            }
        )

    def pieces(self, batches: Batches) -> Batches:
        """Extract the segments at the locations listed in each text's ``places`` column."""
        for batch in slices(batches):
            data, bounds = arrays.from_binary(batch["text"])
            locations, location_bounds = arrays.from_list_array(batch["places"])
            locations, text_idx, raw = (
                locations.view(_LOCATION_DTYPE),
                arrays.owners(location_bounds),
                data.tobytes(),
            )
            starts = bounds[text_idx] + locations["start"]
            ends = starts + locations["n_windows"] + self.length - 1
            for chunk in arrays.slice_by_size(ends - starts, parcels.BATCH_BYTES):
                segments = [
                    raw[start:end]
                    for start, end in zip(starts[chunk].tolist(), ends[chunk].tolist())
                ]
                metadata = self._described(
                    data,
                    starts[chunk],
                    batch["doc_id"].to_numpy()[text_idx[chunk]],
                    locations[chunk],
                )
                yield metadata.append_column("text", pa.array(segments, pa.binary()))

    def repeats(self, segments: pa.RecordBatch) -> Batches:
        """Find duplicate spans in bounded-size chunks, keeping segments with the same anchor in one chunk."""
        order = np.argsort(segments["key"].to_numpy())
        group_bounds = arrays.run_bounds(segments["key"].to_numpy()[order])
        for chunk in arrays.slice_by_size(np.diff(group_bounds), PIECES_PER_COLLECTION):
            yield self._search_collection(
                segments.take(
                    order[group_bounds[chunk.start] : group_bounds[chunk.stop]]
                )
            )

    def _search_collection(self, segments: pa.RecordBatch) -> pa.RecordBatch:
        """Return one span per segment with duplicates, from its first duplicate window to its last.

        A single span is enough because all windows in a segment overlap.
        """
        locations = segments["place"].to_numpy().view(_LOCATION_DTYPE)
        first_column = self.slack - locations["lead"]
        end_column = first_column + locations["n_windows"]
        first = np.full(len(segments), -1)
        last = np.full(len(segments), -1)
        for column, order, lcp in self._suffix_arrays(segments["text"], first_column):
            # A run of suffixes matching over the full window length may include some that extend past their segment.
            windows = np.flatnonzero(
                ((first_column <= column) & (column < end_column))[order]
            )
            matches = np.flatnonzero(
                np.minimum.reduceat(lcp, windows)[:-1] >= self.length
            )
            duplicates = order[windows[np.concatenate([matches, matches + 1])]]
            first[duplicates], last[duplicates] = column, np.maximum(
                last[duplicates], column
            )
        origin = locations["start"] - first_column
        start = (origin + first).astype(np.int32)
        end = (origin + last + self.length).astype(np.int32)
        return pa.record_batch(
            {"doc_id": segments["doc_id"], "start": start, "end": end}
        ).filter(last >= 0)

    def _suffix_arrays(
        self, segments: pa.Array, first_column: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each column where a window can start, with the segment indices in suffix order and the LCP array."""
        data, bounds = arrays.from_binary(segments)
        with tempfile.TemporaryFile() as columns, tempfile.TemporaryFile() as bwt, tempfile.TemporaryFile() as lcp:
            starts = bounds[:-1] + self.slack - first_column
            column_bwt.write_columns(
                np.pad(data, self.slack), starts, self.length + self.slack, columns
            )
            column_bwt.build(columns, len(segments), self.length, bwt, lcp)
            suffix_arrays = islice(
                column_bwt.recover_suffix_array(bwt, lcp, len(segments), self.length),
                self.length - 1,
                None,
            )
            for column, (order, lcp_values) in zip(
                range(self.slack, -1, -1), suffix_arrays
            ):
                yield column, order, lcp_values
