"""One spelling for each team.

Within a pool, names that are equal after white space around them is removed and letters are lower-cased belong to
one team. Its main spelling is the one most used in the results; accents and inner spaces keep teams apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters with the Unicode property White_Space, for a character class.
SPACE = r"\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
AROUND = f"^[{SPACE}]+|[{SPACE}]+$"


def normalised_name(name: Column) -> Column:
    """The name without surrounding white space, in lower case."""
    return F.lower(F.regexp_replace(name, AROUND, ""))


def spelling_counts(results: DataFrame) -> DataFrame:
    """How many sides of ``results`` use each spelling: ``pool``, ``spelling``, ``norm_name``, ``rows``. The names are
    normalised after counting, once for each spelling."""
    names = results.select("pool", F.explode(F.array("home_team", "away_team")).alias("spelling"))
    return (names.where(F.col("spelling").isNotNull()).groupBy("pool", "spelling").agg(F.count(F.lit(1)).alias("rows"))
            .withColumn("norm_name", normalised_name(F.col("spelling"))))


def main_spellings(results: DataFrame) -> DataFrame:
    """Each team's ``main`` spelling (most sides, then smallest by code point) and its number of ``spellings``."""
    # A negated count turns the order of (rows descending, spelling ascending) into that of one struct.
    return (spelling_counts(results).groupBy("pool", "norm_name")
            .agg(F.min(F.struct(-F.col("rows"), "spelling"))["spelling"].alias("main"), F.count(F.lit(1)).alias("spellings")))


def with_main_spellings(table: DataFrame, spellings: DataFrame, columns: list[str]) -> DataFrame:
    """``table`` with the names in ``columns`` replaced by their team's main spelling in the row's pool. Names of
    teams that ``spellings`` lacks, and NULLs, stay."""
    order = table.columns
    for column in columns:
        one = spellings.select("pool", F.col("norm_name").alias("_name"), F.col("main").alias("_main"))
        table = (table.withColumn("_name", normalised_name(F.col(column))).join(one, ["pool", "_name"], "left")
                 .withColumn(column, F.coalesce("_main", column)).drop("_name", "_main"))
    return table.select(order)
