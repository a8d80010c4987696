"""Ordered computations within groups that do not give a group to one task.

A window partitioned by a group sends every row of the group to one task. When
one group (a pool, a team) holds a large share of the data, that task becomes
the whole job. The operators here range-partition the rows by (group, order)
instead, so a large group is spread over many consecutive partitions, and then
stitch the partitions together with a small per-partition summary:

* :func:`positions_in_group`: the 1-based position of every row within its group
  (``row_number`` over a total order). Rows are numbered inside each partition in
  sorted order; the rows of the same group in earlier partitions are counted from
  the summary and added. Everything stays in the JVM.
  Where a number that follows the order is at hand, its bands take the place of the partitions.
* :func:`running_counts`: running counts of conditions within each group, in the same way.
* :func:`last_known`: the newest value of the group up to each row, in the same way; the core of an as-of join.
* :func:`previous_rows_mean`: the mean of a value over the previous ``n`` rows of
  the same group. Each partition is scanned in order, in whole Arrow batches; the
  last ``n`` rows of a group that continues into the next partition are passed on
  as a halo, so the result equals a ``rowsBetween(-n, -1)`` window exactly.

All others cut lineage with ``checkpoint()`` after the range shuffle, because the range
boundaries are sampled and must not change between the summary and the final pass.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchside.session import checkpoint_root


def _partitions(df: DataFrame, partitions: int | None) -> int:
    return partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _new_groups(batch: pa.RecordBatch, group: list[str]) -> np.ndarray:
    """The rows of a sorted batch with which a group begins. The first row is always one of them."""
    new = np.zeros(batch.num_rows, bool)
    new[0] = True
    for g in group:
        codes = batch[g].dictionary_encode(null_encoding="encode").indices.to_numpy()
        new[1:] |= codes[1:] != codes[:-1]
    return np.flatnonzero(new)


def _key(batch: pa.RecordBatch, group: list[str], row: int) -> tuple:
    return tuple(batch[g][row].as_py() for g in group)


def positions_in_group(df: DataFrame, group: list[str], order: list[Column], name: str, partitions: int | None = None,
                       band: Column | None = None, source: DataFrame | None = None) -> DataFrame:
    """Adds ``name``: the 1-based position of each row in its group by ``order``, which
    must be a total order within the group. Group keys must not be NULL.

    ``band`` is a number that never rises along ``order`` and cuts large groups into parts. Rows are then counted by band and
    numbered within it, without a range shuffle. ``source`` has the same rows, for the counts, where ``df`` is costly to compute."""
    if band is not None:
        higher = Window.partitionBy(*group).orderBy(F.desc("_band")).rowsBetween(Window.unboundedPreceding, -1)
        before = ((df if source is None else source).groupBy(*group, band.alias("_band")).agg(F.count(F.lit(1)).alias("_n"))
                  .select(*group, "_band", F.coalesce(F.sum("_n").over(higher), F.lit(0)).alias("_before")))
        within = Window.partitionBy(*group, "_band").orderBy(*order)
        return (df.withColumn("_band", band).join(before, [*group, "_band"])
                .withColumn(name, (F.col("_before") + F.row_number().over(within)).cast("int")).drop("_band", "_before"))
    checkpoint_root(df.sparkSession)
    keys = [F.col(g).asc() for g in group] + list(order)
    ranged = (df.repartitionByRange(_partitions(df, partitions), *keys)
              .sortWithinPartitions(*keys)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id()))
    ranged = ranged.checkpoint(eager=True)
    summary = ranged.groupBy("_pid", *group).agg(F.min("_mid").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select("_pid", *group, "_first",
                             F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    out = ranged.join(summary, ["_pid", *group])
    pos = (F.col("_before") + F.col("_mid") - F.col("_first") + 1).cast("int")
    return out.withColumn(name, pos).drop("_pid", "_mid", "_first", "_before")


def running_counts(df: DataFrame, group: list[str], order: list[str], flags: dict[str, Column],
                   partitions: int | None = None) -> DataFrame:
    """Adds, for each name in ``flags``, how many rows of the group, up to and including this
    one in ``order``, meet its condition. ``order`` must be a total order within the group,
    and group keys must not be NULL."""
    checkpoint_root(df.sparkSession)
    ranged = (df.select("*", *[F.when(c, 1).otherwise(0).alias(name) for name, c in flags.items()])
              .repartitionByRange(_partitions(df, partitions), *group, *order)
              .withColumn("_pid", F.spark_partition_id())
              .checkpoint(eager=True))
    earlier = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    before = (ranged.groupBy("_pid", *group).agg(*[F.sum(name).alias(name) for name in flags])
              .select("_pid", *group, *[F.coalesce(F.sum(name).over(earlier), F.lit(0)).alias(f"_before_{name}")
                                        for name in flags]))
    within = Window.partitionBy("_pid", *group).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    counted = ranged.withColumns({name: F.sum(name).over(within) for name in flags})
    return (counted.join(before, ["_pid", *group])
            .withColumns({name: F.col(name) + F.col(f"_before_{name}") for name in flags})
            .drop("_pid", *[f"_before_{name}" for name in flags]))


def last_known(df: DataFrame, group: list[str], order: list[str], value: str, name: str,
               partitions: int | None = None) -> DataFrame:
    """Adds ``name``: the last value of ``value`` that is not NULL in the row's group, up to and including this row in
    ``order``, which must be a total order within the group. NULL where there is none, or where a group key is NULL.

    For an as-of join, put the rows that know a value and the rows that ask for one into one table."""
    checkpoint_root(df.sparkSession)
    ranged = (df.repartitionByRange(_partitions(df, partitions), *group, *order)
              .withColumn("_pid", F.spark_partition_id())
              .checkpoint(eager=True))
    earlier = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    before = (ranged.groupBy("_pid", *group)
              .agg(F.max_by(value, F.when(F.col(value).isNotNull(), F.struct(*order))).alias("_last"))
              .select("_pid", *group, F.last("_last", ignorenulls=True).over(earlier).alias("_before")))
    within = Window.partitionBy("_pid", *group).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (ranged.withColumn(name, F.last(value, ignorenulls=True).over(within))
            .join(before, ["_pid", *group], "left")
            .withColumn(name, F.coalesce(name, "_before"))
            .drop("_pid", "_before"))


def _tail_kernel(group: list[str], values: list[str], n: int):
    """Per partition: its first group key and the last ``n`` rows of its last group."""
    def run(batches):
        columns, last, tail = ["_pid", *group, *values], None, []
        for batch in batches:
            if not batch.num_rows:
                continue
            if last is None:
                head = batch.slice(0, 1)
                yield pa.RecordBatch.from_arrays(
                    [head["_pid"], pa.array(["first"]), *[head[g] for g in group], *[pa.nulls(1, pa.float64()) for _ in values]],
                    ["_pid", "_kind", *group, *values])
            start, key = _new_groups(batch, group)[-1], _key(batch, group, -1)
            tail = (tail if start == 0 and key == last else []) + batch.slice(max(start, batch.num_rows - n)).select(columns).to_pylist()
            last, tail = key, tail[-n:]
        if tail:
            rows = pa.RecordBatch.from_pylist(tail, batch.select(columns).schema)
            yield pa.RecordBatch.from_arrays([rows["_pid"], pa.array(["tail"] * len(tail)), *[rows[c] for c in columns[1:]]],
                                             ["_pid", "_kind", *group, *values])
    return run


def _chain_halos(rows, group: list[str], values: list[str], n: int, partitions: int) -> dict:
    """For each partition starting with the group that earlier partitions ended with,
    the last ``n`` value rows of that group before the partition."""
    first, tails = {}, {}
    for r in rows:
        key = tuple(r[g] for g in group)
        if r["_kind"] == "first":
            first[r["_pid"]] = key
        else:
            tails.setdefault(r["_pid"], (key, []))[1].append([r[v] for v in values])
    halos = {}
    carry_key, carry = None, []
    for p in range(partitions):
        if p not in first:
            continue
        if carry_key is not None and first[p] == carry_key:
            halos[p] = (carry_key, carry[-n:])
        key, vals = tails[p]
        if key == carry_key and first[p] == key:
            carry = (carry + vals)[-n:]
        else:
            carry_key, carry = key, vals[-n:]
    return halos


def _scan_kernel(group: list[str], values: list[str], outs: list[str], n: int, halos_bc, with_own: bool):
    def run(batches):
        last, carry = None, None
        for batch in batches:
            if not batch.num_rows:
                continue
            if carry is None:
                last, halo = halos_bc.value.get(int(batch["_pid"][0].as_py()), (None, []))
                carry = np.array(halo, float).reshape(-1, len(values))
            if _key(batch, group, 0) != last:
                carry = carry[:0]
            starts, size, held = _new_groups(batch, group), batch.num_rows, len(carry)
            # How many rows of its group lie before each row, as far as they are known here.
            before = np.arange(size) - np.repeat(starts, np.diff(starts, append=size))
            before[:starts[1] if len(starts) > 1 else size] += held
            count = np.minimum(before + with_own, n)
            rows = np.vstack([carry, np.column_stack([batch[v].to_numpy(zero_copy_only=False).astype(float) for v in values])])
            total = np.zeros((size, len(values)))
            for back in range(0 if with_own else 1, n if with_own else n + 1):
                at = np.flatnonzero(before >= back)
                total[at] += rows[at + held - back]
            with np.errstate(invalid="ignore", divide="ignore"):
                means = total / count[:, None]
            kept = [c for c in batch.schema.names if c != "_pid"]
            yield pa.RecordBatch.from_arrays([*[batch[c] for c in kept], *[pa.array(x, from_pandas=True) for x in means.T.copy()]], [*kept, *outs])
            last = _key(batch, group, -1)
            carry = rows[max(starts[-1] + held if starts[-1] else 0, len(rows) - n):]
    return run


def previous_rows_mean(df: DataFrame, group: list[str], order: list[str], values: dict[str, str],
                       n: int, partitions: int | None = None, with_own: bool = False) -> DataFrame:
    """Adds, for each ``value -> output`` pair, the mean of ``value`` over the previous
    ``n`` rows of the same group in ``order`` (NULL at a group's first row), or, ``with_own``,
    over the last ``n`` rows up to and including this one. Values must be non-NULL numbers."""
    spark = df.sparkSession
    checkpoint_root(spark)
    parts = _partitions(df, partitions)
    keys = group + order
    df = df.persist()  # read twice: for the range boundaries and for the rows
    ranged = (df.repartitionByRange(parts, *keys).sortWithinPartitions(*keys)
              .withColumn("_pid", F.spark_partition_id()))
    ranged = ranged.checkpoint(eager=True)
    df.unpersist()
    vals, outs = list(values), list(values.values())
    tail_fields = [T.StructField("_pid", T.IntegerType()), T.StructField("_kind", T.StringType())]
    tail_fields += [ranged.schema[g] for g in group] + [T.StructField(v, T.DoubleType()) for v in vals]
    tail_df = ranged.select("_pid", *group, *[F.col(v).cast("double").alias(v) for v in vals])
    tails = tail_df.mapInArrow(_tail_kernel(group, vals, n), T.StructType(tail_fields)).collect()
    bc = spark.sparkContext.broadcast(_chain_halos(tails, group, vals, n, parts))
    schema = T.StructType([f for f in ranged.schema.fields if f.name != "_pid"]
                          + [T.StructField(o, T.DoubleType()) for o in outs])
    return ranged.mapInArrow(_scan_kernel(group, vals, outs, n, bc, with_own), schema)
