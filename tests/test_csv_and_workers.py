"""CSV files give back what was written, and workers run the jobs without having the package."""

import datetime as dt
import os
import subprocess
import sys

import pytest

from pitchside.sources.tables import read_csv, write_csv


def test_csv_keeps_every_value(spark, tmp_path):
    rows = [(i, t, dt.datetime(2020, 1, 2, 3, 4, 5, 678901)) for i, t in
            enumerate(["", None, "\\N", "\\\\N", " a ", 'q"u,o\nte', "N", "\\"])]
    df = spark.createDataFrame(rows, "id int, text string, at timestamp")
    write_csv(df, str(tmp_path / "out"))
    assert sorted(map(tuple, read_csv(spark, str(tmp_path / "out"), df.schema).collect())) == sorted(map(tuple, df.collect()))
    with pytest.raises(Exception, match="header"):
        read_csv(spark, str(tmp_path / "out"), df.select("text", "id", "at").schema).collect()


def test_jobs_run_when_workers_cannot_import_the_package(tmp_path):
    root, data = os.path.dirname(os.path.dirname(os.path.abspath(__file__))), os.environ["TEST_DATA_DIR"]
    code = (f"import sys; sys.path.insert(0, {root!r})\n"
            "from pitchside import build_session\nfrom pitchside.plans import features\n"
            f"print('rows', features.run_latest_form(build_session('local[2]', 2), {data + '/sf0.001'!r}).count())")
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", code], cwd=tmp_path, env=env, capture_output=True, text=True, timeout=150)
    assert "rows" in done.stdout, done.stderr[-2000:]
