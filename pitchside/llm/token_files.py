"""Encodes documents to token ids and stores them in bit-plane files, in ascending id order.

A file holds the documents of one range of ids. Token ids are unsigned 32-bit integers, cut into
blocks of ``BLOCK`` ids. Each block is transposed: the first bytes of all its ids, then the second
bytes, and so on. The high bytes are nearly all zero and the low ones have a narrow distribution, so
each plane compresses well on its own with zstandard. The chunk index at the file's end has the place
and size of every plane, so that any range of ids can be read without the rest.

    planes of block 0, planes of block 1, ... | index | length of index (8 bytes) | "IDPLANES"

The index is a zstandard frame of little-endian 64-bit integers: the number of documents, their
lengths in ids, and the length of each plane. The manifest has the documents' own ids, in file order.

Tasks write files with names of their own, and only those of tasks that succeeded are in the manifest.

Rows and values: NULL and empty texts have only the end id. NULL ids come first; rows that repeat an
id stay next to each other, ordered by text.
"""

from __future__ import annotations

import sys
import zlib
from collections.abc import Iterator
from itertools import accumulate, chain
from types import ModuleType

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchside.llm.storage import filesystem, materialise, unique_name
from pitchside.session import scratch_dir

BLOCK = 1 << 18
MAGIC = b"IDPLANES"
#: Words whose ids a task remembers.
WORDS = 1_500_000


def packed(ids: list[list[int]]) -> list[bytes]:
    """Each list as little-endian 32-bit integers."""
    data = np.fromiter(chain.from_iterable(ids), "<u4").tobytes()
    cuts = [0, *accumulate(4 * len(x) for x in ids)]
    return [data[a:b] for a, b in zip(cuts, cuts[1:])]


class Encoder:
    """Texts to the little-endian bytes of their 32-bit token ids.

    With ``by_word``, ids are remembered for each word between ASCII white space. This gives the same
    ids only for vocabularies that lower-case, drop white space, never join what it separates and never
    split before merging where only letters meet.
    """

    def __init__(self, tokenizer_json: str, by_word: bool):
        from tokenizers import Tokenizer
        self.tokenizer, self.by_word = Tokenizer.from_str(tokenizer_json), by_word
        self.known: dict[bytes, bytes] = {}

    def learn(self, words: set[bytes]) -> None:
        # A comma or full stop after a letter is a token of its own.
        ended = [w for w in words if w[-1] in b".," and w[-2:-1].isalpha()]
        stems = words.difference(ended).union([w[:-1] for w in ended], (b".", b","))
        # Lower-case ASCII letters pass the tokenizer's first steps unchanged, as one piece.
        # Words with white space outside ASCII may have several pieces, or none.
        letters, special, plain = [], [], []
        for w in stems:
            if w not in self.known:
                apart = b"<|" in w or not w.isascii() and w.decode().split() != [w.decode()]
                (letters if w.isalpha() and w.islower() else special if apart else plain).append(w)
        tokenize = self.tokenizer.model.tokenize
        self.known.update(zip(letters, packed([[t.id for t in tokenize(w.decode())] for w in letters])))
        found = self.tokens_of(plain) if plain else []
        if len(found) != len(plain):  # a word of nothing but dropped characters
            special, plain, found = special + plain, [], []
        self.known.update(zip(plain, found))
        for w, e in zip(special, self.tokenizer.encode_batch([w.decode() for w in special], add_special_tokens=False)):
            self.known[w] = np.array(e.ids, "<u4").tobytes()
        for w in ended:
            self.known[w] = self.known[w[:-1]] + self.known[w[-1:]]

    def tokens_of(self, words: list[bytes]) -> list[bytes]:
        """The ids of each word, from one pass of the tokenizer's first steps over all of them."""
        tokenize, text = self.tokenizer.model.tokenize, b" ".join(words).decode()
        if self.tokenizer.normalizer:
            text = self.tokenizer.normalizer.normalize_str(text)
        ids, last = [], -1
        for piece, (start, end) in self.tokenizer.pre_tokenizer.pre_tokenize_str(text):
            if start != last:
                ids.append([])
            last = end
            ids[-1] += [t.id for t in tokenize(piece)]
        return packed(ids)

    def encode(self, texts: list[bytes | None]) -> Iterator[bytes]:
        if not self.by_word:
            for text in texts:
                yield np.array(self.tokenizer.encode((text or b"").decode(), add_special_tokens=False).ids, "<u4").tobytes()
            return
        for first in range(0, len(texts), 500):
            # Lower case is what the vocabulary sees; texts with special tokens keep theirs.
            parts = [(t if b"<|" in t else t.lower()).split() if t else [] for t in texts[first:first + 500]]
            words = set().union(*parts)
            new = {w for w in words if w not in self.known}
            if len(self.known) + len(new) > WORDS:
                self.known.clear()
                new = words
            if new:
                self.learn(new)
            for words in parts:
                yield b"".join(map(self.known.__getitem__, words))


def worker_encoder(tokenizer_json: str, by_word: bool) -> Encoder:
    """This Python process's encoder, which keeps the words it knows from one task to the next."""
    kept = sys.modules.setdefault("pitchside-encoders", ModuleType("pitchside-encoders")).__dict__
    key = f"{hash(tokenizer_json)}-{by_word}"
    if key not in kept:
        kept[key] = Encoder(tokenizer_json, by_word)
    return kept[key]


class PlaneWriter:
    """Writes ids to ``out``; :meth:`close` adds the index."""

    def __init__(self, out, level: int = 1):
        import zstandard
        self.out, self.pack = out, zstandard.ZstdCompressor(level=level).compress
        self.held, self.size = [], 0
        self.lengths, self.planes = [], []

    def add(self, ids: bytes) -> None:
        self.lengths.append(len(ids) // 4)
        self.held.append(ids)
        self.size += len(ids)
        if self.size >= 4 * BLOCK:
            self.flush(self.size - self.size % (4 * BLOCK))

    def flush(self, size: int) -> None:
        ids = b"".join(self.held)
        for first in range(0, size, 4 * BLOCK):
            for plane in np.frombuffer(ids[first:min(first + 4 * BLOCK, size)], np.uint8).reshape(-1, 4).T:
                packed = self.pack(plane.tobytes())
                self.planes.append(len(packed))
                self.out.write(packed)
        self.held, self.size = [ids[size:]], len(ids) - size

    def close(self) -> None:
        self.flush(self.size)
        index = self.pack(np.array([len(self.lengths), *self.lengths, *self.planes], "<i8").tobytes())
        self.out.write(index + len(index).to_bytes(8, "little") + MAGIC)


def read_planes(file) -> Iterator[bytes]:
    """The ids of each document in a seekable file, as little-endian bytes."""
    import zstandard
    unpack = zstandard.ZstdDecompressor().decompress
    end = file.seek(0, 2)
    file.seek(max(0, end - 16))
    tail = file.read(16)
    if tail[8:] != MAGIC:
        raise ValueError("not a file of token planes")
    size = int.from_bytes(tail[:8], "little")
    file.seek(end - 16 - size)
    index = np.frombuffer(unpack(file.read(size)), "<i8")
    lengths, planes = index[1:index[0] + 1], index[index[0] + 1:]
    file.seek(0)
    held, place, at = b"", 0, 0
    for length in lengths.tolist():
        pieces, missing = [], 4 * length
        while missing > len(held) - place:
            pieces.append(held[place:])
            missing -= len(held) - place
            held = np.array([np.frombuffer(unpack(file.read(n)), np.uint8) for n in planes[at:at + 4].tolist()]).T.tobytes()
            place, at = 0, at + 4
        pieces.append(held[place:place + missing])
        place += missing
        yield b"".join(pieces)


def write_token_files(documents: DataFrame, tokenizer_path: str, end_id: int, folder: str | None = None, *,
                      by_word: bool = False, files: int | None = None, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Writes the documents' ids, each followed by ``end_id``, to about ``files`` files. Returns the manifest:
    ``path``, ``part`` (the files' order), ``doc_ids``, ``n_ids`` and ``start``, the number of ids in all earlier files."""
    with open(tokenizer_path, encoding="utf-8") as f:
        tokenizer_json = f.read()
    spark = documents.sparkSession
    folder = folder or scratch_dir(spark, "token-planes")
    files = files or int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = documents.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    rows = rows.repartitionByRange(files, "doc_id").sortWithinPartitions("doc_id", "text").withColumn("part", F.spark_partition_id())
    id_type = rows.schema["doc_id"].dataType.simpleString()

    def write(batches):
        import os

        import pyarrow as pa
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        fs, root = filesystem(folder)
        fs.create_dir(root, recursive=True)
        name, ids, part = unique_name("ids", ".planes"), [], None
        with fs.open_output_stream(f"{root}/{name}", compression=None) as out:
            writer, encoder = PlaneWriter(out), worker_encoder(tokenizer_json, by_word)
            end = np.array([end_id], "<u4").tobytes()
            for batch in batches:
                for tokens in encoder.encode(batch.column("text").to_pylist()):
                    writer.add(tokens + end)
                if batch.num_rows:
                    ids.append(batch.column("doc_id"))
                    part = batch.column("part")[0].as_py()
            writer.close()
        if part is not None:
            ids = pa.chunked_array(ids).combine_chunks()
            yield pa.RecordBatch.from_arrays(
                [pa.array([f"{folder}/{name}"]), pa.array([part], pa.int32()), pa.ListArray.from_arrays([0, len(ids)], ids),
                 pa.array([sum(writer.lengths)], pa.int64())], ["path", "part", "doc_ids", "n_ids"])

    manifest = materialise(rows.mapInArrow(write, f"path string, part int, doc_ids array<{id_type}>, n_ids long"), "token-manifest")
    # One row for each file is sorted together.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = manifest.select("path", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)).alias("start"))
    return manifest.join(starts, "path")


def read_token_files(manifest: DataFrame, tokens: bool = True) -> DataFrame:
    """Every document of the files, a task for each file: ``doc_id``, ``start`` (ids before it in all files),
    ``n_tokens``, ``ids_crc32`` of its little-endian ids and, with ``tokens``, the ``ids``."""
    id_type = manifest.schema["doc_ids"].dataType.elementType.simpleString()

    def read(batches):
        import pyarrow as pa
        for batch in batches:
            for path, start, doc_ids in zip(*(batch.column(c) for c in ("path", "start", "doc_ids"))):
                fs, place = filesystem(path.as_py())
                start, first, rows, held = start.as_py(), 0, [], 0

                def table():
                    lengths, crc, ids = zip(*rows)
                    begins = np.cumsum([start, *lengths[:-1]])
                    columns = [doc_ids.values.slice(first, len(rows)), pa.array(begins, pa.int64()), pa.array(lengths, pa.int64()),
                               pa.array(crc, pa.int64())]
                    names = ["doc_id", "start", "n_tokens", "ids_crc32"]
                    if tokens:
                        columns.append(pa.array([np.frombuffer(x, "<u4").astype(np.int64) for x in ids], pa.list_(pa.int64())))
                        names.append("ids")
                    return pa.RecordBatch.from_arrays(columns, names)

                with fs.open_input_file(place) as file:
                    for ids in read_planes(file):
                        rows.append((len(ids) // 4, zlib.crc32(ids), ids if tokens else b""))
                        held += 100 + len(rows[-1][2])
                        if held > 8 << 20:
                            yield table()
                            start, first, rows, held = start + sum(r[0] for r in rows), first + len(rows), [], 0
                if rows:
                    yield table()

    schema = f"doc_id {id_type}, start long, n_tokens long, ids_crc32 long" + ", ids array<long>" * tokens
    return (manifest.select("path", "start", "doc_ids").repartition(max(1, manifest.count()))
            .mapInArrow(read, schema))
