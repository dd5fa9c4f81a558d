import pytest


@pytest.fixture
def spark(spark):
    """The shared session with fewer shuffle partitions, since these tests run many stages on few rows."""
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    yield spark
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


@pytest.fixture
def at_scale(monkeypatch):
    """Lower the size limits so that small inputs exercise the large-corpus code paths."""
    limits = {
        "operators.lookup.MAX_BROADCAST_ROWS": 8,
        "operators.lookup.ROWS_PER_SLICE": 20,
        "llm.common.parcels.BATCH_BYTES": 4_000,
        "llm.decontamination.BLOCK_BYTES": 1_500,
        "llm.dedup.banding.SHINGLES_PER_TILE_SIDE": 600,
        "llm.dedup.repeats.PIECES_PER_COLLECTION": 12,
        "llm.lm.blocks.BLOCK_BYTES": 1,
        "llm.neighbours.NUMBERS_PER_SHARD": 4_000,
        "llm.neighbours.QUERIES_PER_BLOCK": 10,
    }
    for name, value in limits.items():
        monkeypatch.setattr(f"shelfrank.{name}", value)
