"""Writes pages to WARC archives and reads them back.

Every record is a gzip member of its own, so a reader can start at any record and needs no more
memory than one block of a file. The payload is the page in UTF-8, behind the HTTP headers of its
response. Of pages with equal payloads, the one with the largest id is written in full; the others
are ``revisit`` records that name it and repeat only the headers, with the length and digest of the
whole payload.

Reading is sequential: bytes are decompressed as they come, records are framed by their content
length, and the digest of every payload is compared with the header. A record that is cut short or
changed raises ``ValueError``.

Tasks write files with names of their own, and only those of tasks that succeeded are listed in the
manifest, so a repeated task does no harm. Payload digests are grouped without the pages.

Rows and values: a NULL page has an empty payload, and empty payloads are equal. Pages that repeat
both the id and the payload of the full record are written in full too. A NULL id is read back as
NULL, and such a page is never referred to. Line breaks in URLs are percent-encoded.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchside.llm.storage import filesystem, materialise, unique_name
from pitchside.session import scratch_dir

END = b"\r\n\r\n"
RECORDS = "page_id string, record_type string, url string, payload_bytes long, payload_digest string, refers_to string, payload binary"


def digest_text(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def record_id(page_id: str | None) -> str:
    return "<urn:page>" if page_id is None else f"<urn:page:{quote(page_id)}>"


def page_of(name: str | None) -> str | None:
    return unquote(name[10:-1]) if name and name != "<urn:page>" else None


def record(page_id: str | None, url: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One record as a gzip member."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}".encode() + END
    block = http if refers_to is not None else http + payload
    fields = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": record_id(page_id),
              "WARC-Date": date, "WARC-Target-URI": None if url is None else url.replace("\r", "%0D").replace("\n", "%0A"),
              "WARC-Payload-Digest": "sha1:" + digest_text(hashlib.sha1(payload).digest()),
              "Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    if refers_to is not None:
        fields |= {"WARC-Refers-To": record_id(refers_to),
                   "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    head = "\r\n".join(["WARC/1.1", *(f"{k}: {v}" for k, v in fields.items() if v is not None)]).encode()
    member = zlib.compressobj(6, zlib.DEFLATED, 31)
    return member.compress(head + END + block + END) + member.flush()


class Member:
    """The bytes of one gzip member of ``stream``, decompressed as they are read."""

    def __init__(self, stream, ahead: bytes, chunk: int):
        self.stream, self.raw, self.chunk = stream, ahead, chunk
        self.inflate, self.held = zlib.decompressobj(31), b""

    def more(self) -> bytes:
        while not self.inflate.eof:
            out = self.inflate.decompress(self.raw, self.chunk)  # may also be left from earlier input
            self.raw = self.inflate.unused_data if self.inflate.eof else self.inflate.unconsumed_tail
            if out:
                return out
            if not self.inflate.eof and not self.raw:
                self.raw = self.stream.read(self.chunk)
                if not self.raw:
                    raise ValueError("the archive ends within a record")
        return b""

    def fields(self) -> tuple[str, dict[str, str]]:
        """The first line and the fields of a header, up to its blank line."""
        while END not in self.held:
            if not (got := self.more()):
                raise ValueError("a header has no end")
            self.held += got
        head, self.held = self.held.split(END, 1)
        self.header_bytes = len(head) + len(END)
        first, *lines = head.decode().split("\r\n")
        return first, {k.lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}

    def take(self, length: int) -> Iterator[bytes]:
        while length:
            piece, self.held = self.held[:length], self.held[length:]
            length -= len(piece)
            if piece:
                yield piece
            elif not (got := self.more()):
                raise ValueError("a record is shorter than its content length")
            else:
                self.held = got


def read_records(stream, chunk: int = 1 << 18, payloads: bool = True) -> Iterator[tuple]:
    """The records of an archive in file order, as rows of :data:`RECORDS`."""
    ahead = stream.read(chunk)
    while ahead:
        member = Member(stream, ahead, chunk)
        first, fields = member.fields()
        if not first.startswith("WARC/"):
            raise ValueError(f"not a record: {first[:40]!r}")
        http = member.fields()[1]  # the block begins with the response's own header
        digest, kept, size = hashlib.sha1(), [], 0
        for piece in member.take(int(fields["content-length"]) - member.header_bytes):
            digest.update(piece)
            size += len(piece)
            if payloads:
                kept.append(piece)
        if b"".join(member.take(len(END))) != END or member.held or member.more():
            raise ValueError("a record is longer than its content length")
        full = fields["warc-type"] == "response"
        expected = fields["warc-payload-digest"].removeprefix("sha1:")
        if full and (expected != digest_text(digest.digest()) or size != int(http["content-length"])):
            raise ValueError(f"{fields['warc-record-id']}: the payload differs from its digest")
        yield (page_of(fields["warc-record-id"]), fields["warc-type"], fields.get("warc-target-uri"),
               int(http["content-length"]), expected, page_of(fields.get("warc-refers-to")),
               b"".join(kept) if payloads and full else None)
        ahead = member.raw or stream.read(chunk)


def write_archives(pages: DataFrame, folder: str | None = None, *, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html", least_bytes: int = 0, date: str | None = None) -> DataFrame:
    """Writes an archive for each partition of ``pages`` and returns the manifest: ``path``, ``records``.

    Payloads under ``least_bytes`` are always written in full.
    """
    folder = folder or scratch_dir(pages.sparkSession, "warc")
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    pages = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"),
                         F.coalesce(F.col(html_col), F.lit("")).cast("binary").alias("payload"))
    pages = pages.withColumn("sha1", F.unhex(F.sha1("payload")))
    repeated = (pages.where(F.length("payload") >= least_bytes).groupBy("sha1")
                .agg(F.max("page_id").alias("full_id"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"))
    repeated = materialise(repeated, "repeated-payloads")
    revisits = F.when(~F.col("page_id").eqNullSafe(F.col("full_id")), F.col("full_id").cast("string"))
    rows = pages.join(repeated, "sha1", "left").select(F.col("page_id").cast("string"), "url", "payload", revisits.alias("refers_to"))

    def write(batches):
        import pyarrow as pa
        fs, root = filesystem(folder)
        fs.create_dir(root, recursive=True)
        name, count = unique_name("pages", ".warc.gz"), 0
        with fs.open_output_stream(f"{root}/{name}", compression=None) as out:
            for batch in batches:
                for row in zip(*(c.to_pylist() for c in batch.columns)):
                    out.write(record(*row, date))
                    count += 1
        if count:
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "records": pa.array([count], pa.int64())})

    return materialise(rows.mapInArrow(write, "path string, records long"), "warc-manifest")


def read_archives(manifest: DataFrame, payloads: bool = True) -> DataFrame:
    """The records of all archives of a manifest, a task for each archive: :data:`RECORDS`."""
    def read(batches):
        import pyarrow as pa
        names = [x.split()[0] for x in RECORDS.split(", ")]
        kinds = [pa.string()] * 3 + [pa.int64()] + [pa.string()] * 2 + [pa.binary()]
        table = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
        for batch in batches:
            for path in batch.column("path").to_pylist():
                fs, place = filesystem(path)
                rows, held = [], 0
                with fs.open_input_stream(place, compression=None) as stream:
                    for row in read_records(stream, payloads=payloads):
                        rows.append(row)
                        held += 200 + len(row[-1] or b"")
                        if held > 16 << 20:
                            yield table(rows)
                            rows, held = [], 0
                if rows:
                    yield table(rows)

    return manifest.select("path").repartition(max(1, manifest.count())).mapInArrow(read, RECORDS)
