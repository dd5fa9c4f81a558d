"""Lexical scoring formula and result ordering."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default ranking parameters: K controls term frequency saturation and B controls length normalization.
K = 1.2
B = 0.75

DEFAULT_TOP_K = 10
SCORE_DECIMALS = 6


def idf(doc_freq: Column, n_docs: int) -> Column:
    """Compute the inverse document frequency ``ln(n_docs / (doc_freq + 1))``, which may be zero or negative."""
    return F.log(F.lit(n_docs) / (doc_freq + 1))


def impact(
    term_count: Column,
    doc_len: Column,
    avg_len: float | None,
    k: float | Column = K,
    b: float | Column = B,
) -> Column:
    """Compute the term frequency component of the score. Multiply by idf to get the term's weight in the document.

    Unlike standard BM25, saturation is applied to the relative term frequency rather than the raw count.
    """
    relative_tf = term_count / doc_len
    return (
        relative_tf
        * (k + 1)
        / (relative_tf + k * (1 - b + b * F.try_divide(doc_len, F.lit(avg_len))))
    )


def quantize_score(score: Column, decimals: int = SCORE_DECIMALS) -> Column:
    """Quantize a score to a fixed-point integer so that floating-point summation order does not affect ranking."""
    return F.floor(score * 10.0**decimals + 0.5)


def ranking_order(
    score_col: str = "score", decimals: int = SCORE_DECIMALS
) -> list[Column]:
    """Return the sort order for hits: rounded score descending, then product id ascending."""
    return [quantize_score(F.col(score_col), decimals).desc(), F.asc("product_id")]
