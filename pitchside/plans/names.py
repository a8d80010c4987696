"""Gives every team one spelling in all tables that name teams.

A team typed in two ways has its history, rating and form split in two. The spellings are counted once, in the
results. Few teams have more than one, so only these are joined with the results, the largest table.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.operators.cleaning import distinct_by_key
from pitchside.operators.names import AROUND, main_spellings, with_main_spellings
from pitchside.session import scratch_dir
from pitchside.sources.tables import read_parquet, read_table, replace_table

log = logging.getLogger(__name__)

#: The columns with team names of each table.
NAMES = {"match_results": ["home_team", "away_team"], "fixtures": ["home_team", "away_team"], "brackets": ["team_a", "team_b"]}

MAIN_SPELLINGS_SQL = f"""
SELECT pool, norm_name, arg_min(spelling, (-n, spelling)) AS main
FROM (SELECT pool, spelling, lower(regexp_replace(spelling, '{AROUND}', '', 'g')) AS norm_name, count(*) AS n
      FROM (SELECT pool, unnest([home_team, away_team]) AS spelling FROM match_results)
      WHERE spelling IS NOT NULL GROUP BY ALL)
GROUP BY ALL
"""


def standardised_sql(table: str) -> str:
    """Rows of ``table`` with main spellings."""
    one, two = NAMES[table]
    return f"""
WITH main AS ({MAIN_SPELLINGS_SQL})
SELECT t.* REPLACE (coalesce(a.main, t.{one}) AS {one}, coalesce(b.main, t.{two}) AS {two})
FROM {"(SELECT DISTINCT * FROM match_results)" if table == "match_results" else table} t
LEFT JOIN main a ON a.pool = t.pool AND a.norm_name = lower(regexp_replace(t.{one}, '{AROUND}', '', 'g'))
LEFT JOIN main b ON b.pool = t.pool AND b.norm_name = lower(regexp_replace(t.{two}, '{AROUND}', '', 'g'))
"""


STANDARDISE_TEAM_NAMES_SQL = standardised_sql("match_results")


def standardise_team_names(results: DataFrame, others: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Writes ``match_results`` (each match once) and the tables of ``others`` (by their names, all rows) with main
    spellings as Parquet tables under ``out_dir``. Returns the written results. A team may now meet itself; such rows
    are kept for the validation that follows."""
    spark = results.sparkSession
    replace_table(main_spellings(results), f"{out_dir}/team_spellings")
    spellings = read_parquet(spark, f"{out_dir}/team_spellings")
    typed_differently = spellings.where(F.col("spellings") > 1)
    tables = {"match_results": with_main_spellings(distinct_by_key(results, "match_id"), typed_differently, NAMES["match_results"])}
    tables |= {name: with_main_spellings(table, spellings, NAMES[name]) for name, table in others.items()}
    for name, table in tables.items():
        replace_table(table, f"{out_dir}/{name}.parquet")
        log.info("wrote %s with main spellings to %s", name, out_dir)
    return read_table(spark, out_dir, "match_results")


def run_standardise_team_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """The results, fixtures and brackets of ``base_dir`` with one spelling for each team, in a new folder."""
    others = {name: read_table(spark, base_dir, name) for name in ("fixtures", "brackets")}
    return standardise_team_names(read_table(spark, base_dir, "match_results"), others, scratch_dir(spark, "standardised"))
