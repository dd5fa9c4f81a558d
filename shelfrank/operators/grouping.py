"""Helpers for grouping rows by key, including heavily skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_SALT_BUCKETS = 1_024


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Keep the first row per key. Each partition is deduplicated before the shuffle."""
    return top_n_per_key(df, keys, order_by, 1, rank="_place").drop("_place")


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank: str = "rank",
) -> DataFrame:
    """Keep the first ``n`` rows per key and add their zero-based position as the column named by ``rank``.

    Spark's window group limit keeps ``n`` rows per key in each partition before the shuffle, but only for ``n`` up to
    a threshold. Above it, rows are first ranked and limited within salted buckets of each key for the same effect.
    """
    if n > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        salt = F.pmod(F.xxhash64(*df.columns), F.lit(_SALT_BUCKETS))
        df = _rank_and_limit(df, [*keys, salt], order_by, n, rank).drop(rank)
    return _rank_and_limit(df, keys, order_by, n, rank).withColumn(
        rank, F.col(rank) - 1
    )


def repartition_by_key(df: DataFrame, key: str) -> DataFrame:
    """Repartition by ``key`` before a step that multiplies the row count.

    The partition count is explicit because Spark would otherwise size partitions by input, not by downstream work.
    """
    spark = df.sparkSession
    n_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    return df.repartition(n_partitions, key)


def fingerprint(value: Column) -> Column:
    """Hash a large value into a compact key. Combining two 64-bit hashes makes the collision risk negligible."""
    hashes = (F.lpad(F.hex(F.xxhash64(F.lit(seed), value)), 16, "0") for seed in (1, 2))
    return F.unhex(F.concat(*hashes))


def _rank_and_limit(
    df: DataFrame, keys: Sequence, order_by: Sequence, n: int, rank: str
) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank, row_number).where(F.col(rank) <= n)
