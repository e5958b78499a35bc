"""The size check before a broadcast."""

from rillet.operators.broadcast import broadcast_if_small, fits_broadcast


def test_long_values_count_by_their_bytes(spark):
    short = spark.createDataFrame([("é", 1), (None, None)], "name string, id long")
    long = spark.createDataFrame([("x" * 1000, 1)], "name string, id long")
    assert fits_broadcast(short, 67) and not fits_broadcast(short, 66)
    assert not broadcast_if_small(long, 500)[1]
    assert fits_broadcast(short.limit(0), 0)
