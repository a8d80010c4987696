"""Removes passages that repeat: every byte covered by a ``length``-byte string that also starts earlier.

Earlier means in a document with a smaller id, or at a smaller place in the same document. Strings are
judged on the input, never across documents, and overlaps count.

Method: suffix arrays over shards of text, with the shards chosen so that equal strings always meet.
Every string has an *anchor*: of its ``GRAM``-byte pieces, the one with the smallest hash. Equal
strings have equal anchors, so a string can only repeat if its anchor does.

1. Each file of the working copy sends its sorted, distinct anchor fingerprints, Golomb-Rice coded, to
   their owners, which answer with those that other files hold too.
2. Each file cuts out the *stretches* of text whose anchors are repeated. Of equal stretches in one file
   only the first is sent on (and any of an earlier document that follows it in the file); the others are
   repeated as a whole. So a passage that a third of
   all documents share reaches a shard once per file.
3. A shard again sets equal stretches aside. If different ones share an anchor, their suffixes are sorted by
   induced sorting. Suffixes that are neighbours in the array and
   share ``length`` bytes are equal strings; all but the earliest are repeated.
4. The repeated spans return to the file of their document, which reports what is left.

Texts are written to the working folder once and then read by tasks file by file; they are never shuffled.

Rows and values: ids are integers; NULL comes first. NULL texts are empty. Rows that repeat an id stand in
the order of their files. The result has fixed columns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchside.llm.exact_dedup import BITS, golomb_decode, golomb_encode
from pitchside.llm.storage import filesystem
from pitchside.llm.suffixes import common_prefixes, suffix_array
from pitchside.session import scratch_dir

GRAM = 32
#: Bytes of documents whose anchors are found together; positions must fit into 24 bits.
BATCH = 1 << 19
#: Bytes of stretches that a shard sorts together, about.
SORTED = 1 << 20
#: Bytes of text for each owner of fingerprints, about.
OWNED = 40_000_000

SPANS = "part int, doc int, begin long, end long"


def documents_of(path: str) -> Iterator[list[tuple[int, int | None, bytes]]]:
    """The rows of a file in batches: their number in the file, id and text."""
    import pyarrow.parquet as pq
    fs, place = filesystem(path)
    with fs.open_input_file(place) as file:
        first, held, size = 0, [], 0
        for batch in pq.ParquetFile(file).iter_batches(1000, columns=["doc_id", "text"]):
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                held.append((first, doc_id, text or b""))
                first, size = first + 1, size + len(held[-1][2])
                if size >= BATCH:
                    yield held
                    held, size = [], 0
        yield held


def anchors(texts: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """The stretches of all texts: fingerprint of the anchor, text number, first start and number of starts."""
    out = []
    sizes = np.array([len(t) for t in texts], np.int64)
    data, ends = b"".join(texts), np.cumsum(sizes)
    window, step = length - GRAM + 1, 1 << 22
    for low in range(0, len(data) - length + 1, step):
        piece = data[low:low + step + length]  # one start more than the step, if there is one
        n = len(piece) - 7
        words = np.ndarray((n,), "<u8", piece, strides=(1,)).copy()
        half = (words[:-8] * np.uint64(0x9E3779B97F4A7C15)) ^ (words[8:] * np.uint64(0xC2B2AE3D27D4EB4F) >> np.uint64(7))
        grams = (half[:-16] ^ half[:-16] >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9) + half[16:]
        grams = (grams ^ grams >> np.uint64(32)) * np.uint64(0x94D049BB133111EB)
        # The leftmost smallest hash of each window: the hash above, its place below.
        least, width = (grams & ~np.uint64(0xFFFFFF)) | np.arange(len(grams), dtype=np.uint64), 1
        while width * 2 <= window:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        if window > width:
            least = np.minimum(least[:width - window], least[window - width:])
        least = least[:step]
        place = (least & np.uint64(0xFFFFFF)).astype(np.int64)
        start = low + np.arange(len(place))
        text = np.searchsorted(ends, start, side="right")
        text[start + length > ends[text]] = -1
        first = np.flatnonzero((np.diff(place, prepend=-1) != 0) | (np.diff(text, prepend=-2) != 0))
        count = np.diff(np.append(first, len(place)))
        first, count = first[text[first] >= 0], count[text[first] >= 0]
        # Smallest hashes crowd at the low end of their range: spread them evenly over the owners again.
        spread = grams[place[first]] * np.uint64(0x9E3779B97F4A7C15)
        out.append((spread >> np.uint64(64 - BITS), text[first], start[first], count))
    if not out:
        return tuple(np.zeros(0, np.int64) for _ in range(4))
    gram, text, start, count = (np.concatenate(x).astype(np.int64) for x in zip(*out))
    return gram, text, start - (ends - sizes)[text], count


def _send(owners: int, length: int):
    """The files' distinct anchor fingerprints, coded for each owner, with a bit for those the file repeats."""
    def run(batches):
        for rows in batches:
            for part, path in zip(rows["part"].tolist(), rows["path"]):
                found = [anchors([t for _, _, t in docs], length)[0] for docs in documents_of(path)]
                own, count = np.unique(np.concatenate(found), return_counts=True)
                cuts = np.searchsorted(own * owners >> BITS, np.arange(owners + 1))
                out = [(part, path, o, golomb_encode(own[a:b]), np.packbits(count[a:b] > 1).tobytes())
                       for o, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if a < b]
                yield pd.DataFrame(out, columns=["part", "path", "owner", "coded", "repeated"])
    return run


def _answer(rows: pd.DataFrame) -> pd.DataFrame:
    """For each file, the fingerprints that it or any other file repeats."""
    lists = [golomb_decode(x) for x in rows["coded"]]
    own = [np.unpackbits(np.frombuffer(b, np.uint8), count=len(x)) > 0 for b, x in zip(rows["repeated"], lists)]
    _, place, count = np.unique(np.concatenate(lists), return_inverse=True, return_counts=True)
    shared = np.split(count[place] > 1, np.cumsum([len(x) for x in lists])[:-1])
    return rows[["part", "path"]].assign(coded=[golomb_encode(x[a | b]) for x, a, b in zip(lists, own, shared)])


def _cut_out(length: int):
    """The files' stretches with repeated anchors. Those without text repeat an earlier one of their file."""
    def cut(part: int, path: str, coded: list[bytes]) -> Iterator[pd.DataFrame]:
        repeated = np.sort(np.concatenate([golomb_decode(x) for x in coded]))
        first = {}  # the earliest document so far with each stretch
        for docs in documents_of(path) if len(repeated) else ():
            keys = [(doc_id is not None, doc_id or 0, doc) for doc, doc_id, _ in docs]
            gram, text, start, count = anchors([t for _, _, t in docs], length)
            use = repeated[np.minimum(np.searchsorted(repeated, gram), len(repeated) - 1)] == gram
            out = []
            for g, t, s, n in zip(*(x[use].tolist() for x in (gram, text, start, count))):
                doc, doc_id, data = docs[t]
                stretch = data[s:s + n + length - 1]
                earliest = first.get(stretch)
                new = earliest is None or keys[t] < earliest
                if new:  # an earlier document that comes later in the file: both keep their text
                    first[stretch] = keys[t]
                out.append((g, part, doc, doc_id, s, n, stretch if new else None))
            yield pd.DataFrame(out, columns=["gram", "part", "doc", "doc_id", "start", "n", "stretch"])

    def run(batches):
        held = None
        for rows in batches:  # sorted by file
            for part, path, coded in rows[["part", "path", "coded"]].itertuples(index=False):
                if held and held[0] != part:
                    yield from cut(*held)
                    held = None
                held = held or (part, path, [])
                held[2].append(coded)
        if held:
            yield from cut(*held)
    return run


def repeated_starts(rows: pd.DataFrame, length: int) -> pd.DataFrame:
    """The spans of strings that start earlier in the same rows; the rows come in their documents' order."""
    data = np.frombuffer(b"".join(rows["stretch"]), np.uint8)
    size = rows["stretch"].str.len().to_numpy()
    ends = np.cumsum(size)
    row = np.repeat(np.arange(len(rows)), size)
    within = np.arange(len(data)) - (ends - size)[row]
    array = suffix_array(data, length)
    equal = common_prefixes(data, array, length)[array] >= length
    group = np.cumsum(~equal)
    real = (within < rows["n"].to_numpy()[row])[array]  # others run over the end of their stretch
    array, group = array[real], group[real]
    earliest = np.full(int(group.max(initial=0)) + 1, len(data))
    np.minimum.at(earliest, group, array)
    again = np.zeros(len(data) + 1, bool)
    again[array[array != earliest[group]]] = True
    edge = np.flatnonzero(again[:-1] & (~np.append(False, again[:-2]) | (within == 0)))
    stop = np.flatnonzero(again[:-1] & (~again[1:] | np.append(within[1:] == 0, True)))
    own = row[edge]
    return pd.DataFrame({"part": rows["part"].to_numpy()[own], "doc": rows["doc"].to_numpy()[own],
                         "begin": rows["start"].to_numpy()[own] + within[edge],
                         "end": rows["start"].to_numpy()[own] + within[stop] + length})


def _sort_shards(length: int):
    def run(batches):
        def whole(copies):
            return pd.DataFrame({"part": copies["part"], "doc": copies["doc"], "begin": copies["start"],
                                 "end": copies["start"] + copies["n"] + (length - 1)})

        def found(rows):
            rows = rows.sort_values(["doc_id", "part", "doc", "start"], na_position="first")
            copies = rows.duplicated("stretch")
            yield whole(rows[copies])
            rows = rows[~copies]
            # Strings of one stretch have their one anchor at different places, so they differ.
            rows = rows[rows.duplicated("gram", keep=False)]
            if len(rows):
                yield repeated_starts(rows, length)

        held, size = [], 0
        for rows in batches:  # sorted by anchor; the last one may go on in the next batch
            copies = rows["stretch"].isna()
            yield whole(rows[copies])
            held.append(rows[~copies])
            size += int(held[-1]["stretch"].str.len().sum())
            if size >= SORTED:
                rows = pd.concat(held, ignore_index=True)
                cut = int(np.searchsorted(rows["gram"].to_numpy(), rows["gram"].iloc[-1]))
                if cut:
                    yield from found(rows[:cut])
                held = [rows[cut:]]
                size = int(held[0]["stretch"].str.len().sum())
        rows = pd.concat(held, ignore_index=True) if held else []
        if len(rows):
            yield from found(rows)
    return run


def _report(files: pd.DataFrame, spans: pd.DataFrame) -> pd.DataFrame:
    """What is left of each document of a file."""
    out = []
    spans = spans.sort_values(["doc", "begin"])
    cuts = np.searchsorted(spans["doc"].to_numpy(), np.arange(int(spans["doc"].max()) + 2 if len(spans) else 1))
    begins, ends = spans["begin"].to_numpy(), spans["end"].to_numpy()
    for docs in documents_of(files["path"].iloc[0]) if len(files) else ():
        for doc, doc_id, text in docs:
            kept, place, runs = hashlib.sha256(), 0, 0
            left = len(text)
            if doc + 1 < len(cuts) and cuts[doc] < cuts[doc + 1]:
                begin = begins[cuts[doc]:cuts[doc + 1]]
                reach = np.maximum.accumulate(ends[cuts[doc]:cuts[doc + 1]])
                new = np.append(True, begin[1:] > reach[:-1])
                for a, b in zip(begin[new].tolist(), reach[np.append(new[1:], True)].tolist()):
                    kept.update(text[place:a])
                    place, runs, left = b, runs + 1, left - (b - a)
            kept.update(text[place:])
            out.append((doc_id, len(text), len(text) - left, runs, kept.hexdigest()))
    out = pd.DataFrame(out, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])
    return out.astype({"doc_id": "Int64"})


def repeated_passages(documents: DataFrame, length: int = 100, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal runs removed) and
    ``kept_sha256`` of the bytes that stay. ``length`` must be above 32."""
    spark = documents.sparkSession
    folder = scratch_dir(spark, "passage-texts")
    documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text")).write.parquet(folder)
    copy = spark.read.schema("doc_id long, text binary").parquet(folder)
    paths = sorted(copy.inputFiles())
    files = (spark.range(len(paths)).select(F.col("id").cast("int").alias("part"),
                                            F.get(F.split(F.lit("\n".join(paths)), "\n"), F.col("id").cast("int")).alias("path"))
             .repartition(max(1, len(paths))))
    total = copy.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    sent = files.mapInPandas(_send(-(-total // OWNED) or 1, length), "part int, path string, owner int, coded binary, repeated binary")
    answers = sent.groupBy("owner").applyInPandas(_answer, "part int, path string, coded binary")
    stretches = answers.repartition(max(1, len(paths)), "part").sortWithinPartitions("part").mapInPandas(
        _cut_out(length), "gram long, part int, doc int, doc_id long, start long, n long, stretch binary")
    # Copies without text need no shard of their own anchor.
    spread = F.when(F.col("stretch").isNull(), F.xxhash64("part", "doc", "start")).otherwise(F.col("gram"))
    spans = (stretches.repartition(spread).sortWithinPartitions("gram").mapInPandas(_sort_shards(length), SPANS))
    return files.groupBy("part").cogroup(spans.groupBy("part")).applyInPandas(
        _report, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
