"""Web pages as WARC archives with a two-level capture index.

Records are gzip members, so each can be read alone from its offset. A page whose payload was
captured before is stored as a revisit record that refers to the full one.

The index has one line per capture, sorted by its URL with the host reversed (``com,example)/a``),
so a site's captures are neighbours. Lines are stored in compressed blocks, range-partitioned over
files; a directory per file keeps the first key and place of every block. A lookup bisects the
files' first keys, then one directory, reads one run of blocks, and then the records themselves.

Archives are written and read through ``pyarrow.fs``, which opens local, HDFS and object-store
paths alike. Records name their page in ``WARC-Record-ID`` as ``<urn:page:ID>``.
"""

from __future__ import annotations

import bisect
import gzip
import hashlib
import json
import uuid
from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.words import read_table, stored
from tidemark.session import new_run_folder

LEAST_SHARED_BYTES = 1000
LINES_PER_BLOCK = 3000
CAPTURED_AT = "1970-01-01T00:00:00Z"
LINK_FIELDS = "key string, page_id long, file string, offset long, length long"
LINK_NAMES = ["key", "page_id", "file", "offset", "length"]
LINK_TYPES = [pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64()]


def sort_key(url: str | None) -> str:
    """The URL with its host's parts reversed, without scheme and user; empty for none."""
    try:
        parts = urlsplit((url or "").strip())
        host, port = (parts.hostname or ""), parts.port
    except ValueError:
        return (url or "").strip()
    query = f"?{parts.query}" if parts.query else ""
    return ",".join(reversed(host.split("."))) + (f":{port}" if port else "") + ")" + (parts.path or "/") + query


def _record(page_id: int, url: str | None, digest: str, payload: bytes, refers_to: int | None, captured_at: str) -> bytes:
    """One record: the payload's record, or a revisit without the payload."""
    target = "".join((url or "").split())
    headers = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{page_id}>",
        f"WARC-Date: {captured_at}",
        f"WARC-Target-URI: {target}",
        f"WARC-Payload-Digest: sha1:{digest}",
        f"X-Payload-Length: {len(payload)}",
    ]
    body = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    if refers_to is None:
        body += payload
    else:
        headers += [f"WARC-Refers-To: <urn:page:{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    headers += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(body)}"]
    return "\r\n".join(headers).encode("utf-8") + b"\r\n\r\n" + body + b"\r\n\r\n"


def parse_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """A record's headers by lower-case name, and its payload (empty for a revisit)."""
    head, _, rest = data.partition(b"\r\n\r\n")
    lines = head.decode("utf-8").split("\r\n")[1:]
    headers = {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
    return headers, rest[: int(headers["content-length"])].partition(b"\r\n\r\n")[2]


def _page_of(header: str | None) -> int | None:
    return int(header.removeprefix("<urn:page:").removesuffix(">")) if header else None


def assign_originals(pages: DataFrame, least_bytes: int = LEAST_SHARED_BYTES) -> DataFrame:
    """``pages`` with ``payload``, ``digest`` and ``refers_to``, the page that holds an equal payload.

    Of pages with equal payloads of at least ``least_bytes``, the one with the largest id holds it
    and has a null ``refers_to``, like every page whose payload is its own.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    digests = pages.select("page_id", F.octet_length(payload).alias("bytes"), F.sha1(payload).alias("digest"))
    shared = digests.where(F.col("bytes") >= least_bytes).groupBy("digest").agg(F.max("page_id").alias("original"), F.count("*").alias("n"))
    originals = stored(shared.where("n > 1").select("digest", "original"), "shared-payloads")
    rows = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("digest"))
    return rows.join(originals, "digest", "left").select("*", F.when(F.col("original") != F.col("page_id"), F.col("original")).alias("refers_to")).drop("original")


def write_archives(pages: DataFrame, folder: str, captured_at: str = CAPTURED_AT) -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) to ``folder``; one index row per record.

    Null html is an empty payload, a null url an empty one. Tasks write files of their own names, and
    only files named in the returned rows count, so a repeated task leaves no double records.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = fs.FileSystem.from_uri(folder)
        name, out, offset = f"pages-{uuid.uuid4().hex}.warc.gz", None, 0
        for batch in batches:
            if out is None:
                system.create_dir(root, recursive=True)
                out = system.open_output_stream(f"{root}/{name}", compression=None)
            rows = []
            for page_id, url, payload, digest, refers_to in zip(*(batch.column(c).to_pylist() for c in ("page_id", "url", "payload", "digest", "refers_to"))):
                member = gzip.compress(_record(page_id, url, digest, payload, refers_to, captured_at), 6, mtime=0)
                out.write(member)
                rows.append({"key": sort_key(url), "page_id": page_id, "file": name, "offset": offset, "length": len(member)})
                offset += len(member)
            yield pa.RecordBatch.from_pylist(rows, pa.schema(list(zip(LINK_NAMES, LINK_TYPES))))
        if out is not None:
            out.close()

    columns = assign_originals(pages).select("page_id", "url", "payload", "digest", "refers_to")
    return stored(columns.mapInArrow(write, LINK_FIELDS), "captures")


def read_archives(captures: DataFrame, folder: str) -> DataFrame:
    """Fetch the record of every capture: its headers, and length and digest of the payload found in it.

    ``captures`` has ``file``, ``offset`` and ``length``. Tasks get neighbouring records in order, so each
    archive is read from front to back.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = fs.FileSystem.from_uri(folder)
        name, archive = None, None
        for batch in batches:
            rows = []
            for file, offset, length in zip(*(batch.column(c).to_pylist() for c in ("file", "offset", "length"))):
                if file != name:
                    if archive is not None:
                        archive.close()
                    name, archive = file, system.open_input_file(f"{root}/{file}")
                headers, payload = parse_record(gzip.decompress(archive.read_at(length, offset)))
                response = headers["warc-type"] == "response"
                rows.append(
                    {
                        "page_id": _page_of(headers["warc-record-id"]),
                        "payload_bytes": len(payload) if response else int(headers["x-payload-length"]),
                        "payload_digest": hashlib.sha1(payload).hexdigest() if response else headers["warc-payload-digest"].removeprefix("sha1:"),
                        "record_type": headers["warc-type"],
                        "refers_to": _page_of(headers.get("warc-refers-to")),
                    }
                )
            yield pa.RecordBatch.from_pylist(rows, schema)
        if archive is not None:
            archive.close()

    schema = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())])
    places = stored(captures.select("file", "offset", "length"), "record-places")
    files = places.select("file").distinct().count()
    in_order = places.repartitionByRange(max(1, files), "file", "offset").sortWithinPartitions("file", "offset")
    return in_order.mapInArrow(read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")


def write_index(captures: DataFrame, folder: str, lines_per_block: int = LINES_PER_BLOCK) -> None:
    """Write the sorted captures in compressed blocks, a directory per file, and the files' first keys."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = fs.FileSystem.from_uri(folder)
        name, directory, offset, lines = uuid.uuid4().hex, [], 0, []
        out = None

        def flush() -> int:
            block = gzip.compress("".join(json.dumps(line) + "\n" for line in lines).encode(), 6, mtime=0)
            out.write(block)
            directory.append([lines[0][0], offset, len(block)])
            return len(block)

        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("key", "page_id", "file", "offset", "length"))):
                if out is None:
                    system.create_dir(root, recursive=True)
                    out = system.open_output_stream(f"{root}/{name}.blocks", compression=None)
                lines.append(row)
                if len(lines) == lines_per_block:
                    offset += flush()
                    lines.clear()
        if out is not None:
            if lines:
                flush()
            out.close()
            with system.open_output_stream(f"{root}/{name}.directory", compression=None) as places:
                places.write(json.dumps(directory).encode())
            yield pa.RecordBatch.from_pylist([{"first_key": directory[0][0], "name": name}])

    in_order = captures.repartitionByRange("key", "page_id").sortWithinPartitions("key", "page_id")
    in_order.mapInArrow(write, "first_key string, name string").write.parquet(f"{folder}/files")


def indexed_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of the index, read block by block from the places that its directories name."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name in batch.column("name").to_pylist():
                with system.open_input_file(f"{root}/{name}.directory") as places:
                    directory = json.loads(places.read())
                with system.open_input_file(f"{root}/{name}.blocks") as blocks:
                    for _, offset, length in directory:
                        lines = [json.loads(line) for line in gzip.decompress(blocks.read_at(length, offset)).splitlines()]
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*lines), LINK_TYPES)], names=LINK_NAMES)

    files = spark.read.parquet(f"{folder}/files").select("name")
    return files.repartition(max(1, files.count())).mapInArrow(read, LINK_FIELDS)


class CaptureIndex:
    """Looks up captures by URL, reading a directory, a run of blocks and the records asked for."""

    def __init__(self, spark: SparkSession, index_folder: str, archive_folder: str):
        self.index, self.index_root = fs.FileSystem.from_uri(index_folder)
        self.archives, self.archive_root = fs.FileSystem.from_uri(archive_folder)
        # One row per index file: a fixed number of partitions, whatever the number of captures.
        self.files = [(r["first_key"], r["name"]) for r in spark.read.parquet(f"{index_folder}/files").orderBy("first_key").collect()]

    def captures(self, url: str) -> list[tuple[int, str, int, int]]:
        """(page id, file, offset, length) of every capture of ``url``, by page id."""
        key, found = sort_key(url), []
        for _, name in self._holding(self.files, key):
            with self.index.open_input_file(f"{self.index_root}/{name}.directory") as places:
                directory = json.loads(places.read())
            with self.index.open_input_file(f"{self.index_root}/{name}.blocks") as blocks:
                for _, offset, length in self._holding(directory, key):
                    lines = [json.loads(line) for line in gzip.decompress(blocks.read_at(length, offset)).splitlines()]
                    low = bisect.bisect_left(lines, key, key=lambda line: line[0])
                    high = bisect.bisect_right(lines, key, key=lambda line: line[0])
                    found += [tuple(line[1:]) for line in lines[low:high]]
        return sorted(found)

    @staticmethod
    def _holding(parts: list, key: str) -> list:
        """The sorted parts that can hold ``key``, given each part's first key."""
        first = bisect.bisect_left(parts, key, key=lambda part: part[0])
        return parts[max(0, first - 1) : bisect.bisect_right(parts, key, key=lambda part: part[0])]

    def read(self, url: str) -> list[tuple[dict[str, str], bytes]]:
        """Headers and payload of every capture of ``url``."""
        out = []
        for _, name, offset, length in self.captures(url):
            with self.archives.open_input_file(f"{self.archive_root}/{name}") as archive:
                out.append(parse_record(gzip.decompress(archive.read_at(length, offset))))
        return out


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive and index all pages, then fetch every record from the place that the index gives."""
    folder = new_run_folder(spark, "warc")
    folder = folder if "://" in folder else f"file://{folder}"
    captures = write_archives(read_table(spark, tables_dir, "pages"), f"{folder}/archives")
    write_index(captures, f"{folder}/index")
    return read_archives(indexed_captures(spark, f"{folder}/index"), f"{folder}/archives")
