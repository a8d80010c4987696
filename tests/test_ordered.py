import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from pitchside.operators.ordered import positions_in_group, previous_rows_mean


def hot_group_rows(spark, n=3000, seed=3):
    """One group holding most rows, a few small groups, ties in the ordering value."""
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        g = 0 if rnd.random() < 0.8 else rnd.randrange(1, 6)
        rows.append((g, f"T{g}", rnd.randrange(50), i * 7 + 1, rnd.randrange(-3, 4)))
    return spark.createDataFrame(rows, "pool int, team string, day int, match_id long, v int")


@pytest.mark.parametrize("parts", [1, 7, 23, 900])
def test_positions_equal_row_number(spark, parts):
    df = hot_group_rows(spark)
    order = [F.col("day").desc(), F.col("match_id").asc()]
    got = positions_in_group(df, ["pool", "team"], order, "pos", partitions=parts)
    want = df.withColumn("pos", F.row_number().over(Window.partitionBy("pool", "team").orderBy(*order)))
    assert {(r.match_id, r.pos) for r in got.collect()} == {(r.match_id, r.pos) for r in want.collect()}


def test_positions_by_band_equal_row_number_and_shuffle_rows_once(spark):
    df = hot_group_rows(spark)
    order = [F.col("day").desc(), F.col("match_id").asc()]
    got = positions_in_group(df, ["pool", "team"], order, "pos", band=F.floor(F.col("day") / 7))
    want = df.withColumn("pos", F.row_number().over(Window.partitionBy("pool", "team").orderBy(*order)))
    assert {(r.match_id, r.pos) for r in got.collect()} == {(r.match_id, r.pos) for r in want.collect()}
    assert "rangepartitioning" not in got._jdf.queryExecution().toString()


@pytest.mark.parametrize("parts", [1, 9, 40, 900])
def test_previous_rows_mean_equals_window(spark, parts):
    df = hot_group_rows(spark, seed=parts)
    got = previous_rows_mean(df, ["pool", "team"], ["day", "match_id"], {"v": "m"}, 5, partitions=parts)
    w = Window.partitionBy("pool", "team").orderBy("day", "match_id").rowsBetween(-5, -1)
    want = df.withColumn("m", F.avg("v").over(w))
    a = {r.match_id: r.m for r in got.collect()}
    b = {r.match_id: r.m for r in want.collect()}
    assert a.keys() == b.keys()
    assert all((a[k] is None and b[k] is None) or a[k] == pytest.approx(b[k], abs=1e-12) for k in b)


def test_previous_rows_of_a_group_without_name(spark):
    df = hot_group_rows(spark, n=300).withColumn("team", F.when(F.col("pool") > 0, F.col("team")))
    got = previous_rows_mean(df, ["pool", "team"], ["day", "match_id"], {"v": "m"}, 5, partitions=3)
    want = df.withColumn("m", F.avg("v").over(Window.partitionBy("pool", "team").orderBy("day", "match_id").rowsBetween(-5, -1)))
    assert {r.match_id: r.m for r in got.collect()} == pytest.approx({r.match_id: r.m for r in want.collect()})
