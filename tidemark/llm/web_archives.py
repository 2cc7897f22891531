"""Write pages as WARC records in ZIP-packaged archives, and read such archives.

An archive holds two stored members: the records, each compressed on its own,
and an index of where each lies.  A reader takes the archive's directory, then
the index, then any record by its byte range; nothing is extracted.

Equal payloads are stored once: one record is the response, and the others
revisit it, with the payload's digest and length but not its bytes.
"""

from __future__ import annotations

import base64
import functools
import gzip
import hashlib
import io
import json
import uuid
import zipfile
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tables import read_corpus_table, written
from tidemark.llm.zip_archives import ZipArchive
from tidemark.session import run_folder

RECORDS, INDEX = "archive/data.warc.gz", "indexes/index.jsonl"
RESPONSE, REVISIT = "response", "revisit"
#: Payload bytes after which a task begins another archive.
ARCHIVE_BYTES = 1 << 30
#: Bytes of neighbouring records read at once.
READ_BYTES = 8 << 20
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD_SCHEMA = ("page_id long, url string, record_type string, refers_to long, payload_digest string, "
                 "payload_bytes long, payload binary")


def warc_record(page_id, url: str | None, payload: bytes, refers_to, date: str) -> bytes:
    """One WARC 1.1 record; with ``refers_to``, a revisit that leaves the payload out."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = {"WARC-Type": REVISIT if refers_to is not None else RESPONSE, "WARC-Record-ID": f"<urn:page:{page_id}>",
              "WARC-Date": date, "WARC-Payload-Digest": f"sha1:{digest}",
              "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    if url is not None:
        fields["WARC-Target-URI"] = url.replace("\r", "%0D").replace("\n", "%0A")
    if refers_to is not None:
        fields |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": _SAME_PAYLOAD}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return head.encode("utf-8", "replace") + block + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple:
    """``RECORD_SCHEMA``'s values of one record; a payload that its digest does not fit is an error."""
    head, _, rest = record.partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    if not version.startswith("WARC/"):
        raise ValueError("not a WARC record")
    fields = {k.lower(): v for k, v in (line.split(": ", 1) for line in lines)}
    http, _, payload = rest[:int(fields["content-length"])].partition(b"\r\n\r\n")
    length = next(int(line.split(b":")[1]) for line in http.split(b"\r\n") if line.lower().startswith(b"content-length:"))
    digest = fields["warc-payload-digest"].removeprefix("sha1:")
    revisit = fields["warc-type"] == REVISIT
    if not revisit and (len(payload) != length or base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest):
        raise ValueError(f"{fields['warc-record-id']}: the payload is damaged")
    return (_page(fields["warc-record-id"]), fields.get("warc-target-uri"), fields["warc-type"],
            _page(fields.get("warc-refers-to")), digest, length, None if revisit else payload)


def _page(name: str | None) -> int | None:
    number = name and name.removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number and number != "None" else None


class _ArchiveWriter:
    """Writes one archive to a file of its own."""

    def __init__(self, folder: str):
        self.path = f"{folder}/{uuid.uuid4().hex}.zip"
        filesystem, inner = pafs.FileSystem.from_uri(self.path)
        filesystem.create_dir(inner.rpartition("/")[0], recursive=True)
        self._sink = filesystem.open_output_stream(inner)
        self._zip = zipfile.ZipFile(self._sink, "w", zipfile.ZIP_STORED)
        self._records = self._zip.open(RECORDS, "w", force_zip64=True)
        self._index, self._at, self.payload_bytes = io.BytesIO(), 0, 0

    def add(self, page_id, url, payload: bytes, refers_to, date: str) -> None:
        data = gzip.compress(warc_record(page_id, url, payload, refers_to, date), 6, mtime=0)
        self._records.write(data)
        self._index.write(json.dumps({"id": page_id, "offset": self._at, "length": len(data)}).encode() + b"\n")
        self._at += len(data)
        self.payload_bytes += len(payload)

    def close(self) -> str:
        self._records.close()
        self._zip.writestr(INDEX, self._index.getvalue())
        self._zip.close()
        self._sink.close()
        return self.path


def _write(batches: Iterator[pa.RecordBatch], folder: str, date: str) -> Iterator[pa.RecordBatch]:
    archive, paths = None, []
    for batch in batches:
        for page_id, url, html, refers_to in zip(*(batch[c] for c in ("page_id", "url", "html", "refers_to"))):
            archive = archive or _ArchiveWriter(folder)
            archive.add(page_id.as_py(), url.as_py(), html.as_py().encode("utf-8", "replace"), refers_to.as_py(), date)
            if archive.payload_bytes >= ARCHIVE_BYTES:
                paths.append(archive.close())
                archive = None
    if archive:
        paths.append(archive.close())
    yield pa.RecordBatch.from_arrays([pa.array(paths, pa.string())], names=["path"])


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()]
    names = ["page_id", "url", "record_type", "refers_to", "payload_digest", "payload_bytes", "payload"]
    for path in (p for batch in batches for p in batch["path"].to_pylist()):
        with ZipArchive(path) as archive:
            index = [json.loads(line) for line in archive.read(INDEX).splitlines()]
            while index:
                first, count = index[0]["offset"], 1
                while count < len(index) and index[count]["offset"] + index[count]["length"] - first <= READ_BYTES:
                    count += 1
                near, index = index[:count], index[count:]
                data = archive.read(RECORDS, first, near[-1]["offset"] + near[-1]["length"] - first)
                rows = [parse_record(gzip.decompress(data[x["offset"] - first:][:x["length"]])) for x in near]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)


def write_web_archives(pages: DataFrame, folder: str, revisit_from: int = 0,
                       date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as archives below ``folder``; returns their ``path``.

    Of pages with equal payloads of at least ``revisit_from`` bytes, the one with
    the largest ``page_id`` is the response and the others revisit it; all smaller
    payloads are responses.  A null ``html`` is an empty payload.  Repeated rows
    with the largest id are responses each.  A null ``page_id`` is below all
    others, and pages that only share their payload with such pages are all
    responses.  ``date`` is the capture date of the records.  Other columns are
    ignored; an empty table gives no archives.  Every archive is a new file, and
    only those of finished tasks are listed.
    """
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    rows = pages.select("page_id", "url", html.alias("html"), F.sha1(html.cast("binary")).alias("digest"))
    shared = (rows.where(F.octet_length("html") >= revisit_from).groupBy("digest")
              .agg(F.max("page_id").alias("first"), F.count("*").alias("copies")).where("copies > 1"))
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))
    return written(rows.join(shared, "digest", "left").select("page_id", "url", "html", refers_to.alias("refers_to"))
                   .mapInArrow(functools.partial(_write, folder=folder, date=date), "path string"), "web_archive_list")


def read_web_archives(archives: DataFrame) -> DataFrame:
    """The records of ``archives`` (``path``), as ``RECORD_SCHEMA``; a revisit's ``payload`` is null."""
    return (archives.repartition(max(1, archives.count()), "path").mapInArrow(_read, RECORD_SCHEMA))


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive all ``pages``, read the archives back and describe each record."""
    folder = run_folder(spark, "web_archives")
    archives = write_web_archives(read_corpus_table(spark, source_dir, "pages"), folder)
    return read_web_archives(archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
