"""Join helpers for keys that are heavily skewed on one side, such as terms in postings or texts in requests."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.sizes import has_fixed_width
from shelfrank.sources.workspace import materialize_with_stats

MAX_BROADCAST_ROWS = 500_000
# In-memory size. Repetitive rows can be a thousand times smaller on disk.
MAX_BROADCAST_BYTES = 32 * 1024 * 1024
# Keys with more rows than this are salted across multiple tasks.
ROWS_PER_SLICE = 200_000
MAX_FILTER_WORDS = 2_000_000
_KEYS_PER_WORD = 5
_FIXED_COLUMN_BYTES = 16


class Lookup:
    """The smaller side of a join, with a measured or bounded size rather than an estimate.

    The rows are materialized and measured unless the caller's upper bounds show that they can be broadcast. This
    requires ``max_rows``, plus ``max_bytes`` if the schema has variable-width columns.
    """

    def __init__(
        self,
        df: DataFrame,
        key: str,
        max_rows: int | None = None,
        max_bytes: int | None = None,
    ):
        self.key = key
        if max_rows is not None and max_bytes is None and has_fixed_width(df.schema):
            max_bytes = max_rows * len(df.columns) * _FIXED_COLUMN_BYTES
        if (
            max_rows is None
            or max_bytes is None
            or not _can_broadcast(max_rows, max_bytes)
        ):
            df, max_rows, max_bytes = materialize_with_stats(df)
        self.rows = df
        self.max_rows = max_rows
        self.is_small = _can_broadcast(max_rows, max_bytes)

    @classmethod
    def large(cls, df: DataFrame, key: str) -> "Lookup":
        """Materialize a lookup that grows with the data. It is never broadcast, so all sizes use the same plan."""
        lookup = cls(df, key)
        lookup.is_small = False
        return lookup

    def hinted(self) -> DataFrame:
        """Return the rows with a broadcast hint if small, else a merge hint. Use when the other side is not skewed."""
        return F.broadcast(self.rows) if self.is_small else self.rows.hint("merge")

    def join(
        self,
        df: DataFrame,
        salt_col: str,
        how: str = "inner",
        sizes: DataFrame | None = None,
    ) -> DataFrame:
        """Join ``df`` (inner or left) to the lookup, using a broadcast join if the lookup is small, else a salted join.

        The salted join splits each hot key into buckets by hashing ``salt_col`` and replicates its lookup rows
        for each bucket. Pass ``sizes`` if the ``count`` of each key in ``df`` is already known.
        """
        if self.is_small:
            return df.join(self.hinted(), self.key, how)
        sizes = df.groupBy(self.key).count() if sizes is None else sizes
        return self._salted_join(df, salt_col, how, sizes, ROWS_PER_SLICE)

    def fetch(self, table: DataFrame) -> DataFrame:
        """Join the lookup to a much larger table with no hot keys, shuffling as little of that table as possible."""
        return (table if self.is_small else self.narrow(table)).join(
            self.hinted(), self.key
        )

    def narrow(self, table: DataFrame) -> DataFrame:
        """Prefilter a table before joining it to the lookup, to avoid shuffling unmatched rows.

        A small lookup filters by its exact keys. A larger one uses a Bloom filter of bounded size, broadcast as a
        table of 64-bit words. If there are too many keys for the filter, the table is returned unchanged.
        """
        if self.is_small:
            return table.join(
                F.broadcast(self.rows.select(self.key)), self.key, "left_semi"
            )
        if self.max_rows > 8 * _KEYS_PER_WORD * MAX_FILTER_WORDS:
            return table
        key_hash = F.xxhash64(F.col(self.key).cast(self.rows.schema[self.key].dataType))
        word_index = F.pmod(
            key_hash, F.lit(min(self.max_rows // _KEYS_PER_WORD + 1, MAX_FILTER_WORDS))
        )
        mask = _bit_mask(key_hash, 52).bitwiseOR(_bit_mask(key_hash, 58))
        bloom_filter = self.rows.groupBy(word_index.alias("_word")).agg(
            F.bit_or(mask).alias("_bits")
        )
        might_contain = (word_index == F.col("_word")) & (
            mask.bitwiseAND(F.col("_bits")) == mask
        )
        return table.join(F.broadcast(bloom_filter), might_contain, "left_semi")

    def _salted_join(
        self, df: DataFrame, salt_col: str, how: str, sizes: DataFrame, bucket_size: int
    ) -> DataFrame:
        """Join ``df`` to the lookup, salting every key with more than ``bucket_size`` rows.

        If there are too many hot keys to broadcast, their bucket counts are attached to ``df`` by a recursive
        salted join with larger buckets, which has fewer hot keys.
        """
        bucket_count = F.ceil(F.col("count") / bucket_size).alias("_slices")
        hot_keys = Lookup(
            sizes.where(F.col("count") > bucket_size).select(self.key, bucket_count),
            self.key,
        )
        if hot_keys.is_small:
            left_df = df.join(hot_keys.hinted(), self.key, "left")
        else:
            left_df = hot_keys._salted_join(
                df, salt_col, "left", sizes, 16 * bucket_size
            )

        def with_salt(side_df: DataFrame, salt: Column) -> DataFrame:
            return side_df.withColumn("_slice", salt).drop("_n_slices")

        n_buckets = F.coalesce("_n_slices", F.lit(1))
        salted_df = with_salt(
            left_df.withColumnRenamed("_slices", "_n_slices"),
            F.pmod(F.xxhash64(salt_col), n_buckets),
        )
        right_df = self.rows.join(
            hot_keys.hinted().withColumnRenamed("_slices", "_n_slices"),
            self.key,
            "left",
        )
        replicated_df = with_salt(
            right_df, F.explode(F.sequence(F.lit(0), n_buckets - 1))
        )
        return salted_df.join(
            replicated_df.hint("merge"), [self.key, "_slice"], how
        ).drop("_slice")


def find_unmatched_rows(batch: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Anti-join a batch against a much larger table. For a small batch, the table is scanned without a full shuffle."""
    lookup = Lookup(batch, key)
    return lookup.rows.join(lookup.narrow(table.select(key)), key, "left_anti")


def _can_broadcast(n_rows: int, n_bytes: int) -> bool:
    return n_rows <= MAX_BROADCAST_ROWS and n_bytes <= MAX_BROADCAST_BYTES


def _bit_mask(key_hash: Column, offset: int) -> Column:
    """Return a 64-bit mask with one bit set, selected by the six hash bits starting at ``offset``."""
    return F.call_function(
        "shiftleft",
        F.lit(1).cast("bigint"),
        (F.shiftrightunsigned(key_hash, offset) % 64).cast("int"),
    )
