"""Declared schemas of the tables the jobs read and write."""

from pyspark.sql import types as T

MATCH_RESULTS = T.StructType([
    T.StructField("match_id", T.LongType()),
    T.StructField("pool", T.IntegerType()),
    T.StructField("date", T.DateType()),
    T.StructField("home_team", T.StringType()),
    T.StructField("away_team", T.StringType()),
    T.StructField("home_score", T.IntegerType()),
    T.StructField("away_score", T.IntegerType()),
    T.StructField("tournament", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("neutral", T.BooleanType()),
    T.StructField("recorded_at", T.TimestampType()),
    T.StructField("remarks", T.StringType()),
])

RESULT_FEED = T.StructType([
    T.StructField("change_id", T.LongType()),
    T.StructField("match_id", T.LongType()),
    T.StructField("op", T.StringType()),
    T.StructField("pool", T.IntegerType()),
    T.StructField("date", T.DateType()),
    T.StructField("home_team", T.StringType()),
    T.StructField("away_team", T.StringType()),
    T.StructField("home_score", T.IntegerType()),
    T.StructField("away_score", T.IntegerType()),
    T.StructField("tournament", T.StringType()),
    T.StructField("recorded_at", T.TimestampType()),
])

FIXTURES = T.StructType([
    T.StructField("fixture_id", T.LongType()),
    T.StructField("pool", T.IntegerType()),
    T.StructField("kickoff", T.TimestampType()),
    T.StructField("home_team", T.StringType()),
    T.StructField("away_team", T.StringType()),
    T.StructField("tournament", T.StringType()),
])

BRACKETS = T.StructType([
    T.StructField("bracket_id", T.LongType()),
    T.StructField("pool", T.IntegerType()),
    T.StructField("pair_no", T.IntegerType()),
    T.StructField("team_a", T.StringType()),
    T.StructField("team_b", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])

MATCH_FORECASTS = T.StructType([
    T.StructField("forecast_id", T.LongType()),
    T.StructField("match_id", T.LongType()),
    T.StructField("forecaster", T.StringType()),
    T.StructField("issued_at", T.TimestampType()),
    T.StructField("p_away", T.DoubleType()),
    T.StructField("p_draw", T.DoubleType()),
    T.StructField("p_home", T.DoubleType()),
])

# The rated and ranked matches table: one row per kept played match.
MATCHES = T.StructType([
    T.StructField("match_id", T.LongType()),
    T.StructField("pool", T.IntegerType()),
    T.StructField("date", T.DateType()),
    T.StructField("home_team", T.StringType()),
    T.StructField("away_team", T.StringType()),
    T.StructField("home_goals", T.IntegerType()),
    T.StructField("away_goals", T.IntegerType()),
    T.StructField("home_fifa_rank", T.IntegerType()),
    T.StructField("away_fifa_rank", T.IntegerType()),
    T.StructField("tournament", T.StringType()),
])

TABLES = {
    "match_results": MATCH_RESULTS,
    "result_feed": RESULT_FEED,
    "fixtures": FIXTURES,
    "brackets": BRACKETS,
    "match_forecasts": MATCH_FORECASTS,
}
