import datetime as dt

from pitchside.sources.schemas import MATCH_RESULTS
from pitchside.sources.tables import read_parquet, replace_table, scan_table
from tests.compare import assert_rows_equal, rows_of


def test_replace_and_scan_round_trip(spark, tmp_path):
    rows = [(1, 0, dt.date(2020, 1, 1), "Á team", "B, city", 1, None, "Cup ", None, True,
             dt.datetime(2020, 1, 1, 12), "long " * 500)]
    df = spark.createDataFrame(rows, MATCH_RESULTS)
    path = str(tmp_path / "t")
    replace_table(df, path)
    replace_table(df.union(df), path)
    assert read_parquet(spark, path, MATCH_RESULTS).count() == 2
    back = scan_table(spark, path, "results_view", MATCH_RESULTS)
    assert back.schema == MATCH_RESULTS
    assert_rows_equal(rows_of(back, MATCH_RESULTS.fieldNames()), [tuple(rows[0])] * 2, tol=0)
