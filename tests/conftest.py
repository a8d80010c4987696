import os

import duckdb
import pytest

from pitchside.session import build_session, checkpoint_root

DATA_DIR = os.environ["TEST_DATA_DIR"]
TABLES = ["match_results", "result_feed", "fixtures", "brackets", "match_forecasts"]


def data_dir(name: str) -> str:
    return os.path.join(DATA_DIR, name)


@pytest.fixture(scope="session")
def spark():
    extra = {"spark.sql.shuffle.partitions": "8"}
    session = build_session("local[4]", 8, app="pitchside-tests", extra=extra)
    checkpoint_root(session)
    yield session


def duck_views(base_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con


@pytest.fixture(scope="session")
def duck_small():
    return duck_views(data_dir("sf0.01"))


@pytest.fixture(scope="session")
def duck_odd():
    return duck_views(data_dir("odd"))
