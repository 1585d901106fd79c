"""The checked broadcast: a hint only when a count proves the side small."""

from farebox.operators.joins import broadcast_if_small


def _hinted(df):
    return "broadcast" in df._jdf.queryExecution().analyzed().toString().lower()


def test_small_side_is_hinted(spark):
    assert _hinted(broadcast_if_small(spark.range(3), max_rows=3))


def test_side_over_the_bound_is_left_to_a_shuffle_join(spark):
    side = spark.range(4)
    assert not _hinted(broadcast_if_small(side, max_rows=3))
    assert broadcast_if_small(side, max_rows=3).count() == 4
