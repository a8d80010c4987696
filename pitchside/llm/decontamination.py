"""Finds and removes documents that repeat passages of evaluation items.

Words are maximal runs of ASCII letters and digits and of non-ASCII characters, with A-Z
lower-cased. An item's *windows* are its sequences of ``window`` consecutive words; an item
with fewer words is one window. A document word inside any occurrence of a window is *hit*.

Method: every batch of documents is a shard with its own suffix array over words. Only runs
of words that the items also use can match, so only these enter the array; the others are
separators. Every suffix of every item is then searched in the shard's array by bisection, word
by word, all suffixes at once. The range that is left after a whole window holds the places of
every verbatim match. Documents are never shuffled. Items travel to the executors in blocks of
``block_bytes``, one pass over a batch for each block, so their number is not limited by memory
of an executor.

Rows and values: NULL and empty texts have no words and are never contaminated. Repeated rows
and documents with equal ids are judged separately. NULL item texts have no windows. Results of
:func:`find_contamination` have fixed columns, whatever else the input holds;
:func:`remove_contaminated` returns the input's own columns.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes that belong to words, A-Z as a-z; every other byte becomes a space.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
                   for b in range(256))


def words_of(text: bytes | None) -> list[bytes]:
    return text.translate(WORD_BYTES).split() if text else []


class ItemIndex:
    """The words of a block of items as numbers, with the start and length of every window."""

    def __init__(self, items: list[tuple[str, bytes]], window: int):
        self.vocabulary: dict[bytes, int] = {}
        self.names = [name for name, _ in items]
        numbers, starts, lengths, owners = [], [], [], []
        for owner, (_, text) in enumerate(items):
            words = [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words_of(text)]
            for start in range(max(1, len(words) - window + 1) if words else 0):
                starts.append(len(numbers) + start)
                lengths.append(min(window, len(words)))
                owners.append(owner)
            numbers += [*words, 0]
        self.numbers = np.array(numbers, np.int64)
        self.starts, self.lengths, self.owners = (np.array(x, np.int64) for x in (starts, lengths, owners))


def suffix_array(numbers: np.ndarray, depth: int) -> np.ndarray:
    """Positions ordered by the ``depth`` or more numbers that follow them, by doubling."""
    rank, known = numbers.astype(np.int64), 1
    order = np.argsort(rank, kind="stable")
    while known < depth:
        after = np.zeros_like(rank)
        after[:-known] = rank[known:]
        key = rank * (int(rank.max(initial=0)) + 1) + after
        order = np.argsort(key, kind="stable")
        rank[order] = np.cumsum(np.diff(key[order], prepend=key[order[:1]]) != 0) + 1
        if len(rank) and rank[order[-1]] == len(rank):
            break
        known *= 2
    return order


def _bisect(shard, order, low, high, depth, word, right):
    low, high = low.copy(), high.copy()
    while (open_ := low < high).any():
        middle = (low + high) // 2
        found = shard[np.minimum(order[np.minimum(middle, len(order) - 1)] + depth, len(shard) - 1)]
        up = open_ & ((found <= word) if right else (found < word))
        low, high = np.where(up, middle + 1, low), np.where(open_ & ~up, middle, high)
    return low


def search(shard: np.ndarray, order: np.ndarray, index: ItemIndex) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every window that occurs in ``shard``: its number and its range in the array."""
    live = np.arange(len(index.starts))
    low, high = np.zeros(len(live), np.int64), np.full(len(live), len(order), np.int64)
    done = []
    for depth in range(int(index.lengths.max(initial=0)) + 1):
        ended = index.lengths[live] == depth
        done.append((live[ended], low[ended], high[ended]))
        live, low, high = live[~ended], low[~ended], high[~ended]
        word = index.numbers[index.starts[live] + depth] if len(live) else live
        new_low = _bisect(shard, order, low, high, depth, word, right=False)
        high = _bisect(shard, order, new_low, high, depth, word, right=True)
        left = new_low < high
        live, low, high = live[left], new_low[left], high[left]
    return tuple(np.concatenate(x) for x in zip(*done))


def match_texts(texts: list[bytes | None], index: ItemIndex) -> tuple[list[np.ndarray], list[set[str]]]:
    """For each text, which of its words are hit and the names of the items they come from."""
    numbers, lengths = [], []
    for text in texts:
        words = words_of(text)
        lengths.append(len(words))
        numbers.append(np.fromiter(map(index.vocabulary.get, words, repeat(0)), np.int64, len(words)))
        numbers.append(np.zeros(1, np.int64))
    numbers = np.concatenate([np.zeros(1, np.int64), *numbers])
    ends = np.cumsum(np.array(lengths, np.int64) + 1) + 1
    firsts = ends - np.array(lengths, np.int64) - 1
    cover, items = np.zeros(len(numbers) + 1, np.int64), [set() for _ in texts]
    if len(index.starts):
        # Runs of known words shorter than the shortest window cannot match.
        edges = np.flatnonzero(np.diff(np.concatenate([[0], numbers != 0, [0]])))
        begin, end = edges[::2], edges[1::2]
        keep = end - begin >= index.lengths.min()
        size = end[keep] - begin[keep] + 1  # with the separator that follows
        places = np.repeat(begin[keep] - np.cumsum(size) + size, size) + np.arange(size.sum())
        shard = numbers[places]
        order = suffix_array(shard, int(index.lengths.max()))
        window, low, high = search(shard, order, index)
        # Equal windows share one range: mark its places once, under all their items' names.
        ranges: dict[tuple[int, int, int], set[str]] = {}
        for w, a, b in zip(*(x.tolist() for x in search(shard, order, index))):
            ranges.setdefault((a, b, int(index.lengths[w])), set()).add(index.names[index.owners[w]])
        for (a, b, length), names in ranges.items():
            start = places[order[a:b]]
            cover[start] += 1
            cover[start + length] -= 1
            for row in np.unique(np.searchsorted(ends, start, side="right")).tolist():
                items[row] |= names
    hit = np.cumsum(cover)[:-1] > 0
    return [hit[a:a + n] for a, n in zip(firsts.tolist(), lengths)], items


def item_blocks(items: DataFrame, id_col: str, text_col: str, window: int,
                block_bytes: int) -> Iterator[ItemIndex]:
    """The items as indexes of about ``block_bytes`` of text each."""
    block, size = [], 0
    for name, text in items.select(F.col(id_col).cast("string"), F.col(text_col).cast("binary")).toLocalIterator():
        block.append((name or "", bytes(text or b"")))
        size += len(block[-1][1])
        if size >= block_bytes:
            yield ItemIndex(block, window)
            block, size = [], 0
    yield ItemIndex(block, window)


def _reporter(index: ItemIndex):
    def run(batches):
        import pyarrow as pa
        for batch in batches:
            found, names = match_texts(batch.column("text").to_pylist(), index)
            columns = {"doc_id": batch.column("doc_id"), "text": batch.column("text"),
                       "hits": [], "items": [], "n_words": [], "n_hit": [], "longest_hit": []}
            for hit, new, old_hits, old_items in zip(found, names, batch.column("hits").to_pylist(),
                                                     batch.column("items").to_pylist()):
                if old_hits:
                    hit = hit | np.unpackbits(np.frombuffer(old_hits, np.uint8), count=len(hit)).astype(bool)
                edges = np.flatnonzero(np.diff(np.concatenate([[0], hit, [0]])))
                columns["hits"].append(np.packbits(hit).tobytes())
                columns["items"].append(sorted(new.union(old_items or ())))
                columns["n_words"].append(len(hit))
                columns["n_hit"].append(int(hit.sum()))
                columns["longest_hit"].append(int((edges[1::2] - edges[::2]).max(initial=0)))
            yield pa.RecordBatch.from_arrays(
                [columns["doc_id"], columns["text"], pa.array(columns["hits"], pa.binary()),
                 pa.array(columns["items"], pa.list_(pa.string())),
                 *(pa.array(columns[c], pa.int64()) for c in ("n_words", "n_hit", "longest_hit"))],
                names=list(columns))
    return run


def find_contamination(documents: DataFrame, items: DataFrame, window: int = 10, *, id_col: str = "doc_id",
                       text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text",
                       block_bytes: int = 16 << 20) -> DataFrame:
    """One row per document: ``doc_id``, ``n_words``, ``n_hit`` (hit words), ``longest_hit`` (words in the
    longest verbatim passage), ``items`` (sorted names of the items found) and ``hits`` (one bit per word)."""
    out = documents.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("binary").alias("text"),
                           F.lit(None).cast("binary").alias("hits"),
                           F.lit(None).cast("array<string>").alias("items"))
    id_type = out.schema["doc_id"].dataType.simpleString()
    schema = (f"doc_id {id_type}, text binary, hits binary, items array<string>, "
              "n_words long, n_hit long, longest_hit long")
    for index in item_blocks(items, item_id_col, item_text_col, window, block_bytes):
        out = out.select("doc_id", "text", "hits", "items").mapInArrow(_reporter(index), schema)
    return out.select("doc_id", "n_words", "n_hit", "longest_hit", "items", "hits")


def remove_contaminated(documents: DataFrame, items: DataFrame, window: int = 10, *, text_col: str = "text",
                        item_id_col: str = "item_id", item_text_col: str = "text",
                        block_bytes: int = 16 << 20) -> DataFrame:
    """The documents without any hit word, with all their columns."""
    position = documents.columns.index(text_col)

    def cleaner(index: ItemIndex):
        def run(batches):
            import pyarrow as pa
            for batch in batches:
                texts = batch.column(position).cast(pa.binary()).to_pylist()
                yield batch.filter(pa.array([not hit.any() for hit in match_texts(texts, index)[0]], pa.bool_()))
        return run

    for index in item_blocks(items, item_id_col, item_text_col, window, block_bytes):
        documents = documents.mapInArrow(cleaner(index), documents.schema)
    return documents
