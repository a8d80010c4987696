"""Groups documents whose SimHash fingerprints differ in a few bits.

A text's fingerprint has a bit set where more than half of the hashes of its word sequences have
it set. Two fingerprints are linked if they differ in at most ``distance`` bits, and a document's
component is everything reachable over links.

Method: a generalised pigeonhole search. The 64 bits are dealt into ``partitions``; bits that
agree often go into the same one, so that the others tell fingerprints apart better. If partition
i is given a threshold t_i (-1: not searched) and the sum of all t_i + 1 is ``distance`` + 1, two
linked fingerprints must differ in at most t_i bits of some partition i. The thresholds are chosen
by dynamic programming on the number of candidates each would give, counted over all fingerprints.
A fingerprint is then put into the bucket of its own bits in each searched partition, and into
those of the variants within the threshold; all that meet in a bucket are compared in full.

Equal fingerprints are one node, however many documents share them. A bucket with more than
``BLOCK`` fingerprints is cut into blocks, and each pair of blocks is a group of its own. Groups
return links that connect what they found, never all pairs.

Rows and values: NULL and empty texts, and those of white space only, have no words and the
fingerprint zero, which is linked like any other. Texts with fewer words than a shingle are one
shingle. NULL ids count only where a component has no other. The result has fixed columns.
"""

from __future__ import annotations

from itertools import accumulate, combinations, islice, repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchside.llm.components import connected_components
from pitchside.llm.storage import materialise

#: Fingerprints of a bucket that are compared in one group.
BLOCK = 4096
#: Rows that a task compares at a time, at least.
CHUNK = 200_000
#: Bit j of every byte value.
BYTE_BITS = np.array([[b >> j & 1 for j in range(8)] for b in range(256)], np.int64)


def fingerprint(text: bytes | None, words: int) -> int:
    """The unsigned 64-bit fingerprint of a UTF-8 text over shingles of ``words`` words."""
    from xxhash import xxh64_intdigest

    parts = text.lower().split() if text else []
    if not parts:
        return 0
    joined = b" ".join(parts)
    ends = list(accumulate(map(len, parts), lambda end, size: end + 1 + size))
    count = max(1, len(parts) - words + 1)
    starts = [0, *(e + 1 for e in islice(ends, count - 1))]
    pieces = map(joined.__getitem__, map(slice, starts, ends[words - 1:] or ends[-1:]))
    set_bits = np.zeros((8, 256), np.int64)
    for first in range(0, count, 1 << 20):
        n = min(count - first, 1 << 20)
        hashes = np.fromiter(map(xxh64_intdigest, islice(pieces, n), repeat(42)), np.uint64, n)
        places = hashes.view(np.uint8).reshape(-1, 8) + np.arange(0, 2048, 256)
        set_bits += np.bincount(places.ravel(), minlength=2048).reshape(8, 256)
    majority = (set_bits @ BYTE_BITS).ravel() * 2 > count
    return int(np.packbits(majority, bitorder="little").view("<u8")[0])


def _fingerprints(words: int):
    def run(batches):
        import pyarrow as pa
        for batch in batches:
            values = [fingerprint(t, words) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.array(values, np.uint64).view(np.int64))], ["doc_id", "fingerprint"])
    return run


def _bits(values: np.ndarray) -> np.ndarray:
    return np.unpackbits(np.ascontiguousarray(values).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def _agreement(batches):
    """How often each pair of bits is set together, in the rows of one task."""
    import pandas as pd
    together = np.zeros((64, 64))
    for rows in batches:
        bits = _bits(rows["fingerprint"].to_numpy()).astype(np.float32)
        together += bits.T @ bits
    yield pd.DataFrame({"cell": np.arange(4096), "n": together.ravel()})


def correlated_partitions(together: np.ndarray, count: int, partitions: int) -> list[list[int]]:
    """Deals the 64 bits into groups of near-equal size, each time adding the bit that is most
    correlated with those already there."""
    share = np.diag(together) / max(count, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    related = np.abs(together / max(count, 1) - np.outer(share, share)) / np.outer(spread, spread)
    left, groups = list(range(64)), []
    for k in range(partitions):
        size = -(-len(left) // (partitions - k))
        group = [left.pop(int(np.argmin(spread[left])))]
        while len(group) < size:
            group.append(left.pop(int(np.argmax(related[np.ix_(left, group)].sum(axis=1)))))
        groups.append(sorted(group))
    return groups


def _keys(values: np.ndarray, groups: list[list[int]]) -> np.ndarray:
    """The bits of each partition as a number: one row for each partition."""
    values = values.view(np.uint64)
    return np.array([sum(((values >> np.uint64(b)) & np.uint64(1)).astype(np.int64) << j for j, b in enumerate(g))
                     for g in groups])


def _bucket_sizes(groups: list[list[int]], width: int):
    def run(batches):
        import pandas as pd
        sizes = np.zeros(len(groups) << width, np.int64)
        for rows in batches:
            keys = _keys(rows["fingerprint"].to_numpy(), groups) + (np.arange(len(groups)) << width)[:, None]
            sizes += np.bincount(keys.ravel(), minlength=len(sizes))
        yield pd.DataFrame({"bucket": np.flatnonzero(sizes), "n": sizes[sizes > 0]})
    return run


def masks(width: int, threshold: int) -> list[int]:
    """All changes of 1 to ``threshold`` of ``width`` bits."""
    return [sum(1 << b for b in bits) for t in range(1, threshold + 1) for bits in combinations(range(width), t)]


def thresholds(sizes: np.ndarray, widths: list[int], distance: int) -> list[int]:
    """The threshold of each partition, -1 for none, with the least expected work in all.

    ``sizes`` holds the number of fingerprints in every bucket. A row that is sent to a bucket
    counts as much as ``row`` comparisons.
    """
    row, best = 500, {0: (0.0, [])}
    for own, width in zip(sizes, widths):
        places = np.arange(len(own))
        cost, found = [0.0], float((own.astype(float) ** 2).sum()) / 2
        for t in range(distance + 1):
            if t:
                found += sum(float((own * own[places ^ m].astype(float)).sum()) / 2
                             for m in set(masks(width, t)) - set(masks(width, t - 1)))
            cost.append(found + row * float(own.sum()) * (1 + len(masks(width, t)) / 2))
        best = {units: min((best[units - u][0] + cost[u], [*best[units - u][1], u - 1])
                           for u in range(units + 1) if units - u in best and u < len(cost))
                for units in range(distance + 2)}
    return best[distance + 1][1]


def _probes(groups: list[list[int]], width: int, chosen: list[int], blocks: np.ndarray):
    """Sends fingerprints to the buckets of the searched partitions, and to each pair of blocks."""
    def run(batches):
        import pandas as pd
        for rows in batches:
            values = rows["fingerprint"].to_numpy()
            part = values.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(44)
            for p, (keys, t) in enumerate(zip(_keys(values, groups), chosen)):
                for mask in [0, *masks(len(groups[p]), t)] if t >= 0 else []:
                    send = slice(None) if not mask else (keys ^ mask) > keys  # the other of a pair doesn't probe back
                    bucket = (p << width) + (keys[send] ^ mask)
                    n = blocks[bucket]
                    own, value = (part[send] % n.astype(np.uint64)).astype(np.int64), values[send]
                    for other in range(int(n.max(initial=1))):
                        use = (other != own) & (other < n) | (n == 1)
                        a, b = np.minimum(own, other)[use], np.maximum(own, other)[use]
                        yield pd.DataFrame({"place": bucket[use] << 40 | a << 20 | b, "fingerprint": value[use],
                                            "probe": np.full(int(use.sum()), bool(mask))})
    return run


def linked(place: np.ndarray, values: np.ndarray, probe: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links that connect all rows of equal ``place`` (sorted) within ``distance`` bits, as few as suffice."""
    root, links = np.arange(len(values)), []

    def find(x: int) -> int:
        while root[x] != x:
            x = root[x]
        return x

    left, step = np.arange(len(values)), 0
    while len(left):
        step += 1
        left = left[left + step < len(values)]
        left = left[place[left] == place[left + step]]
        near = left[(np.bitwise_count(values[left] ^ values[left + step]) <= distance)
                    & ~(probe[left] & probe[left + step])]
        near = near[root[near] != root[near + step]]
        for a in near.tolist():
            x, y = find(a), find(a + step)
            if x != y:
                root[max(x, y)] = min(x, y)
                links.append((a, a + step))
        while len(near) and (root[root] != root).any():
            root = root[root]
    return links


def _compare(distance: int):
    def run(batches):
        import pandas as pd

        def found(rows):
            values = rows["fingerprint"].to_numpy()
            links = linked(rows["place"].to_numpy(), values.view(np.uint64), rows["probe"].to_numpy(), distance)
            ends = np.array(links, np.int64).reshape(-1, 2)
            return pd.DataFrame({"u": values[ends[:, 0]], "v": values[ends[:, 1]]})

        held, size = [], 0
        for rows in batches:  # sorted by place; the last place may go on in the next batch
            held.append(rows)
            size += len(rows)
            if size >= CHUNK:
                rows = pd.concat(held, ignore_index=True)
                whole = int(np.searchsorted(rows["place"].to_numpy(), rows["place"].iloc[-1]))
                yield found(rows[:whole])
                held, size = [rows[whole:]], len(rows) - whole
        if held:
            yield found(pd.concat(held, ignore_index=True))
    return run


def link_fingerprints(nodes: DataFrame, distance: int, partitions: int) -> DataFrame:
    """Links (u, v) that connect all distinct ``fingerprint`` values within ``distance`` bits."""
    width = -(-64 // partitions)
    nodes = nodes.select("fingerprint")
    cells = nodes.mapInPandas(_agreement, "cell int, n double").groupBy("cell").agg(F.sum("n")).collect()
    together = np.zeros(4096)
    for cell, n in cells:
        together[cell] = n
    groups = correlated_partitions(together.reshape(64, 64), nodes.count(), partitions)
    sizes = np.zeros(partitions << width, np.int64)
    for bucket, n in nodes.mapInPandas(_bucket_sizes(groups, width), "bucket int, n long").groupBy("bucket").agg(F.sum("n")).collect():
        sizes[bucket] = n
    by_partition = sizes.reshape(partitions, -1)
    chosen = thresholds(by_partition, [len(g) for g in groups], distance)
    reached = np.concatenate([sum((own[np.arange(len(own)) ^ m] for m in masks(len(g), t)), own.copy())
                              for own, g, t in zip(by_partition, groups, chosen)])
    blocks = np.where(reached > BLOCK, np.maximum(2, -(-reached // (BLOCK // 2))), 1)
    return (nodes.mapInPandas(_probes(groups, width, chosen, blocks), "place long, fingerprint long, probe boolean")
            .repartition("place").sortWithinPartitions("place")
            .mapInPandas(_compare(distance), "u long, v long"))


def simhash_components(documents: DataFrame, words: int = 4, distance: int = 4, *, partitions: int = 5,
                       id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id``,
    the smallest id in its component. Fewer ``partitions`` (4 at least, to keep the count of buckets
    small) mean more copies of each fingerprint but fewer comparisons."""
    texts = documents.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    hashed = materialise(texts.mapInArrow(_fingerprints(words), f"doc_id {id_type}, fingerprint long"), "fingerprints")
    nodes = materialise(hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "fingerprint-nodes")
    components = connected_components(link_fingerprints(nodes, distance, partitions))
    named = nodes.join(components, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    named = materialise(named, "fingerprint-components")
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return hashed.join(named.join(smallest, "component").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_per_component(documents: DataFrame, words: int = 4, distance: int = 4, *, partitions: int = 5,
                           id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One document of each component, with all its columns: that with the smallest id. NULL ids come last, and of
    documents that repeat the smallest id only one stays."""
    number = "n" * (1 + max(map(len, documents.columns)))  # longer than any other column's name
    # Numbers hold only for rows that are stored.
    rows = materialise(documents.withColumn(number, F.monotonically_increasing_id()), "numbered-documents")
    order = F.struct(F.isnull(id_col).alias("last"), F.col(id_col).alias("id"), F.col(number).alias("number"))
    found = simhash_components(rows.select(order.alias("place"), F.col(text_col).alias("text")), words, distance,
                               partitions=partitions, id_col="place")
    kept = materialise(found.where("doc_id.number = component_id.number").select(F.col("doc_id.number").alias(number)), "kept-documents")
    return rows.join(kept, number, "left_semi").drop(number)
