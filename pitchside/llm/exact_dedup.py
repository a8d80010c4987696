"""Finds documents whose texts are equal after white space is normalised.

Texts are equal when they are identical after every run of space, tab, line feed, vertical tab,
form feed and carriage return is replaced by one space. Of equal texts the row with the smallest
id stays.

Method: only fingerprints travel for most documents. Every input partition sends its sorted,
distinct fingerprints, Golomb-Rice coded, to the owners of their ranges. An owner answers each
partition with a bitmap of the fingerprints that some other partition sent as well. What a
partition then holds as repeated, by a bitmap or on its own, is a suspect. Only the suspects'
texts are shuffled, and grouping these by the text itself settles what is equal. A fingerprint
that is held by a third of all rows is sent once per partition, and equal texts are combined
before the shuffle.

Rows and values: NULL counts as the empty text. NULL ids come last when the row that stays is
chosen. If rows repeat an id and a text, exactly one of them stays. The result has fixed columns,
whatever else the input holds.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchside.llm.storage import materialise

#: Fingerprints are this many bits of a 64-bit hash: few enough to code well, many enough for few false suspects.
BITS = 48
#: Fingerprints for one owner to hold, about.
OWNED = 4_000_000


def normalised(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def golomb_encode(values: np.ndarray) -> bytes:
    """Codes ascending integers by their gaps: quotients in unary, then remainders of fixed width."""
    gaps = np.diff(values, prepend=0)
    width = max(0, int(np.log2(gaps.mean() + 1))) if len(gaps) else 0
    unary = np.zeros(int((gaps >> width).sum()) + len(gaps), np.uint8)
    unary[np.cumsum((gaps >> width) + 1) - 1] = 1
    rest = np.empty((len(gaps), width), np.uint8)
    for bit in range(width):
        rest[:, bit] = gaps >> bit & 1
    return (np.array([len(gaps), width, len(unary)], "<i8").tobytes()
            + np.packbits(unary).tobytes() + np.packbits(rest).tobytes())


def golomb_decode(coded: bytes) -> np.ndarray:
    count, width, unary = np.frombuffer(coded, "<i8", 3).tolist()
    bits = np.frombuffer(coded, np.uint8, offset=24)
    split = -(-unary // 8)
    quotients = np.diff(np.flatnonzero(np.unpackbits(bits[:split], count=unary)), prepend=-1) - 1
    gaps = quotients << width
    rest = np.unpackbits(bits[split:], count=count * width).reshape(count, width)
    for bit in range(width):
        gaps |= rest[:, bit].astype(np.int64) << bit
    return np.cumsum(gaps)


def _send(owners: int):
    """From one partition's fingerprints to a coded list for each owner."""
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        own = np.unique(rows["fingerprint"].to_numpy())
        owner = own * owners >> BITS
        first = np.searchsorted(owner, np.arange(owners + 1))
        out = [(int(rows["part"].iloc[0]), o, golomb_encode(own[a:b]))
               for o, (a, b) in enumerate(zip(first[:-1], first[1:])) if a < b]
        return pd.DataFrame(out, columns=["part", "owner", "coded"])
    return run


def _answer(rows: pd.DataFrame) -> pd.DataFrame:
    """An owner's bitmaps: for each partition, which of its fingerprints others hold too."""
    lists = [golomb_decode(x) for x in rows["coded"]]
    _, place, count = np.unique(np.concatenate(lists), return_inverse=True, return_counts=True)
    shared = np.split(count[place] > 1, np.cumsum([len(x) for x in lists])[:-1])
    return rows[["part", "owner"]].assign(n=[len(x) for x in lists], bitmap=[np.packbits(x).tobytes() for x in shared])


def _suspects(rows: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
    """A partition's documents whose fingerprint is repeated here or elsewhere."""
    own, place, count = np.unique(rows["fingerprint"].to_numpy(), return_inverse=True, return_counts=True)
    answers = answers.sort_values("owner")  # owners' ranges ascend, as the fingerprints do
    shared = np.concatenate([np.unpackbits(np.frombuffer(b, np.uint8), count=n) for b, n in
                             zip(answers["bitmap"], answers["n"])])
    return rows.loc[(shared.astype(bool) | (count > 1))[place], ["doc_id"]]


def exact_duplicates(documents: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``keep_id`` (the id that stays), ``group_size``, ``kept`` and
    ``text_sha256`` of the normalised text."""
    documents = documents.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    text = normalised(F.col("text"))
    hashed = materialise(documents.select(
        "doc_id", F.sha2(text, 256).alias("text_sha256"),
        F.shiftrightunsigned(F.xxhash64(text), 64 - BITS).alias("fingerprint"),
        F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("row")), "text-hashes")

    held = hashed.select("part", "fingerprint", "doc_id")
    owners = max(1, -(-hashed.count() // OWNED))
    answers = (held.groupBy("part").applyInPandas(_send(owners), "part int, owner int, coded binary")
               .groupBy("owner").applyInPandas(_answer, "part int, owner int, n int, bitmap binary"))
    suspects = (held.groupBy("part").cogroup(answers.groupBy("part"))
                .applyInPandas(_suspects, held.select("doc_id").schema))
    suspects = materialise(suspects.distinct(), "duplicate-suspects").withColumnRenamed("doc_id", "suspect")

    groups = (documents.join(suspects, F.col("doc_id").eqNullSafe(F.col("suspect")), "left_semi")
              .groupBy(text.alias("text")).agg(F.count(F.lit(1)).alias("group_size")).where("group_size > 1")
              .select(F.sha2("text", 256).alias("text_sha256"), "group_size"))
    groups = materialise(groups, "duplicate-groups")
    first = (hashed.groupBy("text_sha256")
             .agg(F.min(F.struct(F.isnull("doc_id").alias("last"), "doc_id", "row")).alias("first"))
             .join(groups, "text_sha256"))
    alone = F.isnull("first")
    return hashed.join(first, "text_sha256", "left").select(
        "doc_id", F.when(alone, F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (alone | (F.col("first.row") == F.col("row"))).alias("kept"), "text_sha256")
