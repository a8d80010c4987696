"""Elo ratings over ordered match histories, split across tasks exactly.

Each match reads both teams' current ratings, so ratings within a pool are a
sequential recurrence: no window or grouping by team can express it. A single
pool may hold a large share of all rows, so a pool is not given to one task.
Instead the played rows are range-partitioned by (pool, date, match_id) into
ordered segments that are processed in parallel, each starting from the ratings
carried over from the previous one.

The carried ratings are found by Newton's method. Every segment inside a pool also
returns how its end ratings respond to its start ratings. When a start changes, the
following starts are corrected with these responses at once, so a change crosses the
whole pool in one round. A few rounds reach floating-point accuracy, however many
segments a pool spans. Segments in which a pool begins are exact at once and take part
in the first round only.

A team's end rating responds to the start ratings of the teams it played, of those these
had played, and so on, with shares that add up to 1. Only shares of ``LEAST_SHARE`` or more are
kept, so a segment's response grows with the teams that play in it, whatever the
size of the pool. What is left out costs a round more, not accuracy.

Responses are combined in one task per pool. The ratings at the start of each segment
(8 bytes for each team of its first pool) go to all tasks: they grow with the number
of segments and teams, not with the number of matches.

Several K factors can be rated in one pass; the rating columns then carry the
factor as a suffix.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchside.functions.scalars import ELO_K, ELO_START
from pitchside.session import checkpoint_root

log = logging.getLogger(__name__)

RESPONSE = np.dtype([("team", "i4"), ("other", "i4"), ("share", "f4")])

ORDER = ["pool", "date", "match_id"]
NEEDED = ["pool", "date", "match_id", "home_team", "away_team", "home_score", "away_score"]

#: Largest change of a carried rating in the last round. What is left is a small part of it.
SETTLED = 1e-7

#: Smallest part of a start rating's change that is followed to an end rating.
LEAST_SHARE = 1e-4

#: Up to so many teams of a pool, a segment's response is one table of shares; beyond, it holds only the larger shares.
TABLE_TEAMS = 1000

#: Optional columns with the ratings that the two teams had before the first of the rows.
STARTS = ["home_start", "away_start"]


def rating_columns(ks: Sequence[float]) -> list[tuple[str, str, str, str]]:
    """Names of (home pre, away pre, home post, away post) rating columns per K."""
    if len(ks) == 1:
        return [("home_elo", "away_elo", "home_elo_post", "away_elo_post")]
    out = []
    for k in ks:
        s = f"_k{int(k)}" if float(k).is_integer() else f"_k{k}"
        out.append((f"home_elo{s}", f"away_elo{s}", f"home_elo_post{s}", f"away_elo_post{s}"))
    return out


def _values(batch: pa.RecordBatch, columns: Sequence[str]) -> list[list]:
    return [batch[c].to_numpy(zero_copy_only=False).tolist() for c in columns]


def _rate_rows(ks: tuple[float, ...], start: float, carried):
    """Adds ratings to every row. ``carried`` has the team names of pools that span segments, and the
    ratings (K factors x teams) at the start of each segment that continues a pool."""
    nk, columns = len(ks), rating_columns(ks)

    def run(batches):
        names, starts = carried.value
        cur, ratings = None, [{} for _ in ks]
        for batch in batches:
            rows = _values(batch, ("seg", "pool", "home_team", "away_team", "home_score", "away_score"))
            rows += [_values(batch, [c])[0] if c in batch.schema.names else repeat(start) for c in STARTS]
            found = [([], [], [], []) for _ in ks]
            for seg, pool, home, away, scored, conceded, home_start, away_start in zip(*rows):
                if (seg, pool) != cur:
                    cur = (seg, pool)
                    known = starts.get(cur)
                    ratings = [{} if known is None else dict(zip(names[pool], known[j].tolist())) for j in range(nk)]
                actual = 1.0 if scored > conceded else (0.5 if scored == conceded else 0.0)
                for k, current, (pre_h, pre_a, post_h, post_a) in zip(ks, ratings, found):
                    x, y = current.get(home, home_start), current.get(away, away_start)
                    d = k * (actual - 1.0 / (1.0 + 10.0 ** ((y - x) / 400.0)))
                    current[home], current[away] = x + d, y - d
                    pre_h.append(x)
                    pre_a.append(y)
                    post_h.append(x + d)
                    post_a.append(y - d)
            kept = [c for c in batch.schema.names if c not in ("seg", *STARTS)]
            yield pa.RecordBatch.from_arrays(
                [batch[c] for c in kept] + [pa.array(x, pa.float64()) for values in found for x in values],
                kept + [label for labels in columns for label in labels])

    return run


def _pass_on(shares: dict[int, dict[int, float]], home: int, away: int, part: float) -> None:
    """Moves ``part`` of the difference between two teams' dependence on the start ratings from one to the other."""
    x, y = shares.get(home) or {home: 1.0}, shares.get(away) or {away: 1.0}
    new_x, new_y = {}, {}
    for team in x.keys() | y.keys():
        p, q = x.get(team, 0.0), y.get(team, 0.0)
        moved = part * (p - q)
        if p - moved >= LEAST_SHARE:
            new_x[team] = p - moved
        if q + moved >= LEAST_SHARE:
            new_y[team] = q + moved
    shares[home], shares[away] = new_x, new_y


def _packed(shares: dict[int, dict[int, float]]) -> bytes:
    """(team, team it depends on, share) for all teams that played; a team that kept no share depends on none."""
    rows = [(team, other, share) for team, own in shares.items() for other, share in (own or {team: 0.0}).items()]
    return np.array(rows, RESPONSE).tobytes()


def _packed_table(shares: np.ndarray, played: np.ndarray) -> bytes:
    """The same from a table of the shares of all teams."""
    team, other = np.nonzero(shares[played] >= LEAST_SHARE)
    rows = np.empty(len(team), RESPONSE)
    rows["team"], rows["other"], rows["share"] = played[team], other, shares[played[team], other]
    return rows.tobytes()


def _respond(ks: tuple[float, ...], last: dict[int, int], carried):
    """For each segment, the ratings of its last pool (``last``) at its end and, if that pool began earlier, how they
    respond to the ratings at its start."""
    def run(batches):
        names, starts = carried.value
        seg = ratings = table = shares = None
        for batch in batches:
            if not batch.num_rows:
                continue
            if seg is None:
                seg = batch["seg"][0].as_py()
                pool = last[seg]
                place, known = names[pool], starts.get((seg, pool))
                ratings = (starts[pool] if known is None else known).tolist()
                played = np.zeros(len(place), bool)
                if known is not None and len(place) <= TABLE_TEAMS:
                    table = np.repeat(np.eye(len(place), dtype=np.float32)[:, None], len(ks), axis=1)
                elif known is not None:
                    shares = [{} for _ in ks]
            rows = _values(batch.filter(pc.equal(batch["pool"], pool)), ("home_team", "away_team", "home_score", "away_score"))
            homes, aways = ([place[team] for team in side] for side in rows[:2])
            played[homes] = played[aways] = True
            for h, a, scored, conceded in zip(homes, aways, *rows[2:]):
                actual = 1.0 if scored > conceded else (0.5 if scored == conceded else 0.0)
                parts = []
                for k, current in zip(ks, ratings):
                    e = 1.0 / (1.0 + 10.0 ** ((current[a] - current[h]) / 400.0))
                    current[h] += k * (actual - e)
                    current[a] -= k * (actual - e)
                    parts.append(k * math.log(10.0) / 400.0 * e * (1.0 - e))
                if table is not None:
                    x, y = table[h], table[a]
                    moved = (x - y) * (parts[0] if len(ks) == 1 else np.array(parts, np.float32)[:, None])
                    x -= moved
                    y += moved
                elif shares is not None:
                    for own, part in zip(shares, parts):
                        _pass_on(own, h, a, part)
        if seg is not None:
            responses = [] if known is None else [_packed(own) for own in shares] if table is None else [
                _packed_table(table[:, j], np.flatnonzero(played)) for j in range(len(ks))]
            yield pa.RecordBatch.from_arrays(
                [pa.array([seg], pa.int32()), pa.array([pool], pa.int32()), pa.array([np.array(ratings).tobytes()]),
                 pa.array([responses], pa.list_(pa.binary()))], ["seg", "pool", "ends", "responses"])

    return run


def _link(nk: int, following: dict[int, int], carried):
    """Corrected start ratings of a pool's segments, in order."""
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        starts, new, out = carried.value[1], {}, []
        for seg, pool, ends, responses in rows.sort_values("seg").itertuples(index=False):
            after = np.frombuffer(ends).reshape(nk, -1)
            if len(responses) and seg in new:
                change = new[seg] - starts[seg, pool]
                after = after + change
                for j, packed in enumerate(responses):
                    shares = np.frombuffer(packed, RESPONSE)
                    follow = np.bincount(shares["team"], shares["share"] * change[j][shares["other"]], after.shape[1])
                    played = np.unique(shares["team"])
                    after[j][played] += follow[played] - change[j][played]
            if seg in following:
                new[following[seg]] = after
                out.append((following[seg], pool, after.tobytes(), float(np.abs(after - starts[following[seg], pool]).max())))
        return pd.DataFrame(out, columns=["seg", "pool", "ratings", "change"])

    return run


def _carried_ratings(ordered: DataFrame, ks: tuple[float, ...], start: float):
    """A broadcast of team names and start ratings for the segments that continue a pool, and the number of rounds."""
    sc = ordered.sparkSession.sparkContext
    bounds = ordered.groupBy("seg").agg(F.min("pool").alias("first"), F.max("pool").alias("last")).orderBy("seg").collect()
    links = [(a, b) for a, b in zip(bounds, bounds[1:]) if a["last"] == b["first"]]
    if not links:
        return sc.broadcast(({}, {})), 0
    following = {a["seg"]: b["seg"] for a, b in links}
    given = STARTS if STARTS[0] in ordered.columns else [F.lit(start)] * 2
    sides = F.array(*[F.struct(F.col(t).alias("team"), (F.col(s) if isinstance(s, str) else s).alias("start"))
                      for t, s in zip(("home_team", "away_team"), given)])
    # Every round reads the rows of the pools that span segments, and only these.
    spanning = (ordered.where(F.col("pool").isin(sorted({b["first"] for _, b in links}))).drop("date", "match_id")
                .persist())
    teams = (spanning.select("pool", F.explode(sides).alias("side"))
             .groupBy("pool").agg(F.sort_array(F.collect_set("side")).alias("sides")).collect())
    names = {r["pool"]: {side["team"]: i for i, side in enumerate(r["sides"])} for r in teams}
    starts = {r["pool"]: np.array([[side["start"] for side in r["sides"]]] * len(ks), float) for r in teams}
    starts |= {(b["seg"], b["first"]): starts[b["first"]] for _, b in links}
    carried = sc.broadcast((names, starts))
    active, rounds = sorted(following), 0
    last = {a["seg"]: a["last"] for a, _ in links}
    inner = [a["seg"] for a, _ in links if (a["seg"], a["last"]) in starts]
    while active:
        rounds += 1
        state = (spanning.where(F.col("seg").isin(active))
                 .select("seg", "pool", "home_team", "away_team", "home_score", "away_score")
                 .mapInArrow(_respond(ks, last, carried), "seg int, pool int, ends binary, responses array<binary>"))
        found = state.groupBy("pool").applyInPandas(_link(len(ks), following, carried),
                                                    "seg int, pool int, ratings binary, change double").collect()
        starts = starts | {(r["seg"], r["pool"]): np.frombuffer(r["ratings"]).reshape(len(ks), -1) for r in found}
        carried.unpersist()
        carried = sc.broadcast((names, starts))
        active = inner if max(r["change"] for r in found) > SETTLED else []
    spanning.unpersist()
    return carried, rounds


def _rows_schema(df: DataFrame, ks) -> T.StructType:
    fields = [f for f in df.schema.fields if f.name not in ("seg", *STARTS)]
    for names in rating_columns(ks):
        fields += [T.StructField(n, T.DoubleType()) for n in names]
    return T.StructType(fields)


def _ordered_segments(df: DataFrame, segments: int) -> DataFrame:
    """Rows range-partitioned into ``segments`` ordered segments, tagged and checkpointed."""
    cols = [c for c in df.columns if c != "seg"]
    ordered = (df.select(*cols).repartitionByRange(segments, *ORDER)
               .sortWithinPartitions(*ORDER)
               .withColumn("seg", F.spark_partition_id()))
    return ordered.checkpoint(eager=True)


def elo_ratings(played: DataFrame, k: float | Sequence[float] = ELO_K, start: float = ELO_START,
                segments: int | None = None) -> DataFrame:
    """Pre- and post-match Elo ratings of both sides of every played match.

    ``played`` holds one row per played match with at least pool, date, match_id,
    home_team, away_team, home_score and away_score; other columns pass through.
    Ratings run per pool in (date, match_id) order; each team starts at ``start``,
    the home side gains ``k * (actual - expected)`` and the away side loses it. To continue an
    earlier history, the columns ``home_start`` and ``away_start`` hold each team's rating before the
    first of these rows, the same in all its rows; they are not returned.
    ``segments`` is the session's shuffle partition count unless given.
    """
    ks = tuple(float(x) for x in (k if isinstance(k, Sequence) else [k]))
    spark = played.sparkSession
    checkpoint_root(spark)
    missing = [c for c in NEEDED if c not in played.columns]
    if missing:
        raise ValueError(f"missing columns {missing}")
    ordered = _ordered_segments(played, max(1, segments or int(spark.conf.get("spark.sql.shuffle.partitions"))))
    carried, rounds = _carried_ratings(ordered.select("seg", *NEEDED, *[c for c in STARTS if c in ordered.columns]), ks, start)
    log.info("carried ratings settled in %d rounds", rounds)
    return ordered.mapInArrow(_rate_rows(ks, start, carried), _rows_schema(ordered, ks))


def team_rating_rows(rated: DataFrame) -> DataFrame:
    """Both sides of every rated match as team rows: pre and post ratings, opponent's rating."""
    return rated.select(
        "match_id", "pool", "date",
        F.inline(F.array(
            F.struct(F.col("home_team").alias("team"), F.col("away_team").alias("opponent"),
                     F.lit(1).alias("is_home"),
                     F.col("home_score").alias("goals_for"), F.col("away_score").alias("goals_against"),
                     F.col("home_elo").alias("rating_before"), F.col("home_elo_post").alias("rating_after"),
                     F.col("away_elo").alias("opponent_rating")),
            F.struct(F.col("away_team").alias("team"), F.col("home_team").alias("opponent"),
                     F.lit(0).alias("is_home"),
                     F.col("away_score").alias("goals_for"), F.col("home_score").alias("goals_against"),
                     F.col("away_elo").alias("rating_before"), F.col("away_elo_post").alias("rating_after"),
                     F.col("home_elo").alias("opponent_rating")),
        )),
    )


def final_ratings(rated: DataFrame) -> DataFrame:
    """Each team's rating after its last match, its match count and last date.

    ``max_by`` is an aggregate with a partial step, so a team with very many
    matches is reduced on the map side before the shuffle.
    """
    rows = team_rating_rows(rated)
    return (rows.groupBy("pool", "team")
            .agg(F.max_by("rating_after", F.struct("date", "match_id")).alias("rating"),
                 F.count(F.lit(1)).alias("matches"),
                 F.max("date").alias("last_date")))
