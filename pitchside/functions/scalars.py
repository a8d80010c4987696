"""Column expressions shared by the jobs. All are built-in Spark functions, so they
stay inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000

# Elo defaults: every team starts at 1500 and moves by K = 20 times the surprise.
ELO_START = 1500.0
ELO_K = 20.0

# Smallest and largest probability used for log-loss: machine epsilon of a double.
LOG_LOSS_EPS = 2.220446049250313e-16


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def expected_score(rating: str | Column, opponent: str | Column) -> Column:
    """Elo expected score of a side: 1 / (1 + 10^((opponent - rating) / 400))."""
    return F.lit(1.0) / (F.lit(1.0) + F.pow(F.lit(10.0), (col(opponent) - col(rating)) / F.lit(400.0)))


def actual_score(home: str | Column, away: str | Column) -> Column:
    """Home side's result: 1.0 win, 0.5 draw, otherwise 0.0 (a missing score falls through to 0.0)."""
    h, a = col(home), col(away)
    return F.when(h > a, 1.0).when(h == a, 0.5).otherwise(0.0)


def match_points(goals_for: str | Column, goals_against: str | Column) -> Column:
    """League points: 3 for a win, 1 for a draw, otherwise 0."""
    gf, ga = col(goals_for), col(goals_against)
    return F.when(gf > ga, 3).when(gf == ga, 1).otherwise(0)


def goal_diff(goals_for: str | Column, goals_against: str | Column) -> Column:
    return col(goals_for) - col(goals_against)


def outcome_label(home: str | Column, away: str | Column) -> Column:
    """Class label of a result: 2 home win, 1 draw, otherwise 0 (away win)."""
    h, a = col(home), col(away)
    return F.when(h > a, 2).when(h == a, 1).otherwise(0)


def is_played(date="date", home_score="home_score", away_score="away_score",
              home_team="home_team", away_team="away_team") -> Column:
    """A played row: dated, both scores present and non-negative, two different teams."""
    return (col(date).isNotNull()
            & col(home_score).isNotNull() & col(away_score).isNotNull()
            & (col(home_score) >= 0) & (col(away_score) >= 0)
            & col(home_team).isNotNull() & col(away_team).isNotNull()
            & (col(home_team) != col(away_team)))


def utc_date(ts: str | Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def day_start_utc(d: str | Column) -> Column:
    """The instant 00:00 UTC of a date, whatever the session time zone."""
    return F.timestamp_micros(F.unix_date(col(d)).cast("long") * F.lit(MICROS_PER_DAY))


def hour_start_utc(ts: str | Column) -> Column:
    """An instant truncated to its UTC hour."""
    return F.timestamp_micros(F.floor(F.unix_micros(col(ts)) / F.lit(MICROS_PER_HOUR)) * F.lit(MICROS_PER_HOUR))


def days_between_utc(d: str | Column, ts: str | Column) -> Column:
    """Real number of days from 00:00 UTC of date ``d`` to instant ``ts``."""
    return ((F.unix_micros(col(ts)) - F.unix_date(col(d)).cast("long") * F.lit(MICROS_PER_DAY))
            / F.lit(float(MICROS_PER_DAY)))


def percent_label(p: str | Column) -> Column:
    """``100 * p`` rounded half-even to one decimal with a percent sign, e.g. ``57.3%``."""
    return F.format_string("%.1f%%", F.bround(col(p) * F.lit(100.0), 1))


def percent(p: str | Column) -> Column:
    """``100 * p`` rounded half-even to one decimal."""
    return F.bround(col(p) * F.lit(100.0), 1)


def knockout_win_prob(p_home: str | Column, p_draw: str | Column) -> Column:
    """Chance the home side goes through a knockout tie when a draw is a coin flip."""
    return col(p_home) + F.lit(0.5) * col(p_draw)


def predicted_class(p_away: str | Column, p_draw: str | Column, p_home: str | Column) -> Column:
    """Class with the largest probability (0 away, 1 draw, 2 home), the lowest label on ties."""
    a, d, h = col(p_away), col(p_draw), col(p_home)
    return F.when((a >= d) & (a >= h), 0).when(d >= h, 1).otherwise(2)
