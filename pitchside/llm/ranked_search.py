"""Ranked full-text search: the documents that score highest for each of many items.

Terms are runs of ASCII letters and digits and of all characters outside ASCII; only A-Z are lower-cased. A document
scores, for each distinct term of the item that it holds, the term's weight (rare terms weigh more) times an impact that
grows with the term's occurrences and falls with the document's length. See ``impacts`` and ``ranked_documents``.

Method: a K2-treap over the grid of terms and documents. The documents are indexed in segments. A segment's grid is cut
into quarters again and again; a cell knows which of its quarters hold anything and how much its greatest impact falls
short of the greatest one of the cell around it. A search descends, for a range of documents, along the rows of all the
item's terms at once: the sum of the greatest impacts, times the weights, bounds the score of every document in
the range. The most promising ranges are halved first, and ranges that can't reach the k-th best score so far are
never opened. A range of one document has its exact score, so the result is exact.

The index is written as a table and holds every document and term, whatever the items are. A segment's grid and terms are
compressed, since Spark holds several copies of a row on its way to a task. Items are packed in blocks of
bounded size; each segment is joined with each block. A task keeps k documents for an item, from all its segments.

Rows and values: a NULL text has no terms. Documents without terms match nothing and don't count. Equal scores are ordered
by id, NULL ids last. Rows that repeat an id are documents, or items, of their own. Items without a match have no rows.
Columns besides those named are ignored.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchside.llm.storage import materialise

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: The bytes of a text with A-Z lower-cased and blanks for all that is no term.
BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
#: Distinct (document, term) pairs of a segment, about; a longer document still has a segment to itself.
SEGMENT = 500_000
#: Bytes of text to split at a time.
TEXTS = 4_000_000
#: Distinct terms of an item block, about, and blocks that are sent to all tasks at a time.
BLOCK, BLOCKS = 500_000, 4
#: Ranges of documents that a search opens at a time.
BEAM = 512

INDEX = ("ids array<long>, terms binary, holders binary, document_bits int, term_bits int, top int, "
         "quarters array<binary>, drops array<binary>")
FOUND = "item long, item_id long, doc_id long, score long"


def impacts(counts: np.ndarray, lengths: np.ndarray, documents: int, terms: int) -> np.ndarray:
    """What a term adds for ``counts`` occurrences in documents of ``lengths`` terms, before its weight."""
    relative = 50 + 50 * lengths * documents // terms
    return 1_000_000_000 * counts // (1000 * counts + 20 * relative)


def _split(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All terms of some texts in order, and which text each belongs to."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, ends, data = texts.buffers()
    ends = np.frombuffer(ends, np.int64, len(texts) + 1, texts.offset * 8)
    data = data[ends[0]:ends[-1]].to_pybytes().translate(BYTES) if data else b""
    words = pc.ascii_split_whitespace(pa.Array.from_buffers(texts.type, len(texts), [None, pa.py_buffer(ends - ends[0]), pa.py_buffer(data)]))
    owner = pc.list_parent_indices(words).to_numpy()
    words = words.flatten()
    full = pc.greater(pc.binary_length(words), 0)
    return words.filter(full), owner[full.to_numpy(zero_copy_only=False)]


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Parts of a batch whose texts have about ``TEXTS`` bytes."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy()) // TEXTS
    bounds = [0, *np.flatnonzero(np.diff(ends)) + 1, len(ends)]
    yield from (batch.slice(a, b - a) for a, b in zip(bounds, bounds[1:]) if a < b)


def _interleaved(rows: np.ndarray, columns: np.ndarray, bits: int) -> np.ndarray:
    """The cells' places when quarters are numbered from the outermost to the innermost."""
    low = (1 << bits) - 1
    out = (rows >> bits | columns >> bits) << 2 * bits  # at most one of them has more bits
    for bit in range(bits):
        out |= (rows >> bit & 1) << 2 * bit + 1 | (columns >> bit & 1) << 2 * bit
    return out


def grow_treap(rows: np.ndarray, columns: np.ndarray, values: np.ndarray, row_bits: int, column_bits: int) -> tuple[int, list, list]:
    """The greatest value and, for each level from the top, which quarters of its cells hold anything (a bit for each)
    and how much the greatest values of the cells below fall short."""
    shared = min(row_bits, column_bits)
    cells = _interleaved(rows, columns, shared)
    order = np.argsort(cells)
    cells, values = cells[order], values[order]
    quarters, drops = [], []
    for level in range(max(row_bits, column_bits)):
        width = 2 if level < shared else 1
        above = cells >> width
        first = np.flatnonzero(np.diff(above, prepend=-1))
        greatest = np.maximum.reduceat(values, first)
        fall = np.repeat(greatest, np.diff(first, append=len(cells))) - values
        quarters.append(np.bitwise_or.reduceat(1 << (cells & (1 << width) - 1), first).astype(np.uint8))
        drops.append(fall.astype(np.min_scalar_type(int(fall.max()))))
        cells, values = above[first], greatest
    return int(values[0]), quarters[::-1], drops[::-1]


class Treap:
    """A segment's grid, ready to be searched."""

    #: How many bits of a number below 16 are set.
    SET = np.array([bin(i).count("1") for i in range(16)], np.int32)

    def __init__(self, row_bits: int, column_bits: int, top: int, quarters: list[bytes], drops: list[bytes]):
        self.row_bits, self.column_bits = row_bits, column_bits
        # Each level ends with an empty cell, which stands for all cells that hold nothing.
        self.greatest = [np.array([top, 0], np.int32)]
        self.quarters, self.first = [], []
        for held, fall in zip(quarters, drops):
            held = np.frombuffer(held + b"\0", np.uint8)
            below = self.SET[held]
            count = int(below.sum())
            fall = np.frombuffer(fall, f"u{len(fall) // count}")
            self.quarters.append(held)
            self.first.append(np.cumsum(below, dtype=np.int32) - below)
            self.greatest.append(np.append(np.repeat(self.greatest[-1], below) - fall.astype(np.int32), np.int32(0)))

    def halve(self, depth: int, cells: np.ndarray, starts: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The cells one level deeper, in the rows ``rows``, and the first documents of their ranges."""
        bit = len(self.quarters) - 1 - depth
        row = rows >> bit & 1 if bit < self.row_bits else np.zeros_like(rows)
        held, first, none = self.quarters[depth][cells], self.first[depth][cells], len(self.greatest[depth + 1]) - 1
        halves = []
        for column in range(2 if bit < self.column_bits else 1):
            quarter = (row << 1) + column if bit < min(self.row_bits, self.column_bits) else row + column
            halves.append(np.where(held >> quarter & 1, first + self.SET[held & (1 << quarter) - 1], none))
        return np.concatenate(halves), np.concatenate([starts + (half << bit) for half in range(len(halves))])

    def best(self, rows: np.ndarray, weights: np.ndarray, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` columns with the largest weighted sums over ``rows``, and the sums; only those of ``least`` or more."""
        documents, scores = np.empty(0, np.int64), np.empty(0, np.int64)
        # Open ranges by depth: bounds, first documents, cells.
        opened = {0: (self.greatest[0][:1] * weights.sum(), np.zeros(1, np.int64), np.zeros((1, len(rows)), np.int64))}
        while opened:
            depth = max(opened, key=lambda d: (opened[d][0].max(), d))
            bounds, starts, cells = opened.pop(depth)
            if len(bounds) > BEAM:
                chosen = np.zeros(len(bounds), bool)
                chosen[np.argpartition(-bounds, BEAM)[:BEAM]] = True
                opened[depth] = bounds[~chosen], starts[~chosen], cells[~chosen]
                starts, cells = starts[chosen], cells[chosen]
            cells, starts = self.halve(depth, cells, starts, rows)
            bounds = self.greatest[depth + 1][cells] @ weights
            if depth + 1 == len(self.quarters):
                documents, scores = np.append(documents, starts), np.append(scores, bounds)
                keep = np.lexsort((documents, -scores))[:k]
                documents, scores = documents[keep], scores[keep]
                if len(scores) == k:
                    least = max(least, int(scores[-1]))
            elif depth + 1 in opened:
                bounds, starts, cells = (np.concatenate(x) for x in zip(opened[depth + 1], (bounds, starts, cells)))
                opened[depth + 1] = bounds, starts, cells
            else:
                opened[depth + 1] = bounds, starts, cells
            for d in list(opened):
                keep = opened[d][0] >= max(least, 1)
                if not keep.all():
                    opened[d] = tuple(x[keep] for x in opened[d])
                if not keep.any():
                    del opened[d]
        return documents[scores >= max(least, 1)], scores[scores >= max(least, 1)]


def _segment(parts: list, documents: int, terms: int) -> pa.RecordBatch:
    """One index row from (ids, terms, documents, term numbers, counts, lengths) of consecutive texts."""
    ids = pa.concat_arrays([p[0] for p in parts])
    order = pc.sort_indices(ids, null_placement="at_end").to_numpy()
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    words = pa.concat_arrays([p[1] for p in parts]).dictionary_encode()
    shifts = np.cumsum([0, *[len(p[0]) for p in parts]]), np.cumsum([0, *[len(p[1]) for p in parts]])
    columns = place[np.concatenate([p[2] + s for p, s in zip(parts, shifts[0])])]
    rows = words.indices.to_numpy()[np.concatenate([p[3] + s for p, s in zip(parts, shifts[1])])].astype(np.int64)
    values = impacts(np.concatenate([p[4] for p in parts]), np.concatenate([p[5] for p in parts]), documents, terms)
    # Frequent terms get neighbouring rows, so that full cells lie together.
    holders = np.bincount(rows, minlength=len(words.dictionary))
    frequent = np.argsort(-holders, kind="stable")
    rank = np.empty(len(frequent), np.int64)
    rank[frequent] = np.arange(len(frequent))
    bits = [max(1, int(n - 1).bit_length()) for n in (len(ids), len(frequent))]
    top, quarters, drops = grow_treap(rank[rows], columns, values, bits[1], bits[0])
    ids = ids.take(pa.array(order))
    terms = zlib.compress(" ".join(words.dictionary.take(pa.array(frequent)).to_pylist()).encode(), 1)
    row = [pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids), pa.array([terms]),
           pa.array([holders[frequent].astype(np.int32).tobytes()])]
    blobs = [pa.array([[zlib.compress(x.tobytes(), 1) for x in level]], pa.list_(pa.binary())) for level in (quarters, drops)]
    return pa.RecordBatch.from_arrays([*row, *[pa.array([x], pa.int32()) for x in (*bits, top)], *blobs],
                                      ["ids", "terms", "holders", "document_bits", "term_bits", "top", "quarters", "drops"])


def _lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many texts of a partition have terms, and how many terms they have."""
    held = terms = 0
    for batch in (part for whole in batches for part in _slices(whole)):
        _, owner = _split(batch["text"])
        held, terms = held + int(np.count_nonzero(np.diff(owner, prepend=-1))), terms + len(owner)
    yield pa.RecordBatch.from_pydict({"held": [held], "terms": [terms]})


def _index(documents: int, terms: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, pairs = [], 0
        for batch in (part for whole in batches for part in _slices(whole)):
            words, owner = _split(batch["text"])
            words = words.dictionary_encode()
            if not len(words):
                continue
            distinct = len(words.dictionary)
            pair, count = np.unique(owner.astype(np.int64) * distinct + words.indices.to_numpy(), return_counts=True)
            lengths = np.bincount(owner, minlength=len(batch))
            parts.append((batch["id"], words.dictionary, pair // distinct, pair % distinct, count, lengths[pair // distinct]))
            pairs += len(pair)
            if pairs >= SEGMENT:
                yield _segment(parts, documents, terms)
                parts, pairs = [], 0
                pa.default_memory_pool().release_unused()
        if parts:
            yield _segment(parts, documents, terms)
    return run


def _known(segment: dict[str, pa.Scalar], asked: pa.Array) -> np.ndarray:
    """The rows of some terms in a segment's grid, -1 for those it lacks."""
    held = pc.ascii_split_whitespace(pa.array([zlib.decompress(segment["terms"].as_py()).decode()], pa.large_string())).flatten()
    return pc.fill_null(pc.index_in(asked, value_set=held), -1).to_numpy()


def _holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many documents of each segment hold each of the terms of a block that it has."""
    for batch in batches:
        for i in range(len(batch)):
            segment = {name: batch[name][i] for name in batch.schema.names}
            asked = segment["asked"].values
            rows = _known(segment, asked)
            held = np.frombuffer(segment["holders"].as_py(), np.int32)[rows[rows >= 0]]
            yield pa.RecordBatch.from_arrays([asked.filter(pa.array(rows >= 0)), pa.array(held, pa.int64())], ["term", "df"])


def _search(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {}
        for batch in batches:
            for i in range(len(batch)):
                segment = {name: batch[name][i] for name in batch.schema.names}
                treap = Treap(*[segment[x].as_py() for x in ("term_bits", "document_bits", "top")],
                              *[[zlib.decompress(level) for level in segment[x].as_py()] for x in ("quarters", "drops")])
                ids, items = segment["ids"].values, segment["items"].values
                terms = pc.struct_field(items, "terms")
                rows = _known(segment, pc.struct_field(terms.flatten(), "term"))
                weights = pc.struct_field(terms.flatten(), "weight").to_numpy()
                ends = np.cumsum(pc.list_value_length(terms).to_numpy())
                for item, item_id, a, b in zip(pc.struct_field(items, "item").to_pylist(), pc.struct_field(items, "item_id").to_pylist(), [0, *ends], ends):
                    known = rows[a:b] >= 0
                    if not known.any():
                        continue
                    _, so_far = best.get(item, (None, []))
                    least = so_far[-1][0] if len(so_far) == k else 1
                    found, scores = treap.best(rows[a:b][known], weights[a:b][known], k, least)
                    so_far = so_far + list(zip(scores.tolist(), ids.take(pa.array(found)).to_pylist()))
                    best[item] = item_id, sorted(so_far, key=lambda x: (-x[0], x[1] is None, x[1]))[:k]
        for item, (item_id, found) in best.items():
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (
                [item] * len(found), [item_id] * len(found), [x[1] for x in found], [x[0] for x in found])], ["item", "item_id", "doc_id", "score"])
    return run


def build_index(documents: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> tuple[DataFrame, int]:
    """The index of ``documents``, a row for each segment, and the number of documents that have terms."""
    texts = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    held, terms = texts.select("text").mapInArrow(_lengths, "held long, terms long").agg(F.sum("held"), F.sum("terms")).first()
    return materialise(texts.mapInArrow(_index(held or 0, terms or 0), INDEX), "term-index"), held or 0


def _with_blocks(index: DataFrame, packed: DataFrame, blocks: int, function, schema: str) -> DataFrame:
    """Applies ``function`` to every segment with every block; a few blocks of bounded size are broadcast at a time."""
    results = []
    for first in range(0, blocks, BLOCKS):
        some = list(range(first, min(first + BLOCKS, blocks)))
        pairs = index.withColumn("block", F.explode(F.lit(some))).join(F.broadcast(packed.where(F.col("block").isin(some))), "block")
        results.append(pairs.mapInArrow(function, schema))
    return reduce(DataFrame.union, results)


def ranked_documents(items: DataFrame, documents: DataFrame, *, k: int = 50, item_id_col: str = "item_id", item_text_col: str = "text",
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For every item its ``k`` documents with the highest scores above 0: ``item_id``, ``rank`` from 1, ``doc_id``, ``score``.

    With N documents that have terms, of which df hold a term, its weight is floor(1000 ln((2N + 2) / (2df + 1)))."""
    index, count = build_index(documents, id_col=id_col, text_col=text_col)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    terms = F.array_distinct(F.regexp_extract_all(F.translate(item_text_col, upper, lower), F.lit(TERM), F.lit(0)))
    asked = items.select(F.col(item_id_col).cast("long").alias("item_id"), terms.alias("terms"), F.monotonically_increasing_id().alias("item"))
    asked = asked.select("item", "item_id", F.explode("terms").alias("term"))
    asked = materialise(asked, "item-terms")
    blocks = max(1, -(-asked.count() // BLOCK))
    in_block = lambda key: F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int").alias("block")

    terms = materialise(asked.select("term").distinct().groupBy(in_block("term")).agg(F.collect_list("term").alias("asked")), "term-blocks")
    holders = _with_blocks(index.select("terms", "holders"), terms, blocks, _holders, "term string, df long")
    holders = holders.groupBy("term").agg(F.sum("df").alias("df"))
    weight = F.floor(1000 * F.log((2 * F.lit(count) + 2) / (2 * F.col("df") + 1))).cast("long")
    packed = (asked.join(holders, "term").groupBy("item", "item_id").agg(F.collect_list(F.struct("term", weight.alias("weight"))).alias("terms"))
              .groupBy(in_block("item")).agg(F.collect_list(F.struct("item", "item_id", "terms")).alias("items")))
    found = _with_blocks(index.drop("holders"), materialise(packed, "item-blocks"), blocks, _search(k), FOUND)
    best = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
