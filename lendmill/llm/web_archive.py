"""Write pages to WACZ web archives and read them without extraction.

A WACZ package is a ZIP file with WARC files stored without ZIP compression under ``archive/`` and
CDXJ indexes of their records under ``indexes/``. The reader parses the ZIP directory and the
indexes, then issues byte-range reads, so many tasks can read a large package in parallel. Tasks
open files through Arrow, which supports local file systems, HDFS and object stores.
"""

import gzip
import hashlib
import json
import posixpath
import uuid
import zipfile
import zlib
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import lru_cache, partial
from itertools import batched, chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, lit, sha2, struct

from lendmill.llm.corpus import text_bytes
from lendmill.llm.runtime import BATCH_BYTES, Columns, slice_by_bytes, map_partitions
from lendmill.llm.warc import Record
from lendmill.llm.zip_directory import STORED, ArchiveError, ZipDirectory
from lendmill.operators.joins import Lookup
from lendmill.operators.partitioning import get_shuffle_partitions
from lendmill.session import checkpoint
from lendmill.sources.storage import Storage

RANGE_BYTES = 4 << 20
_MANIFEST = "manifest"
_WARC_NAME = "data.warc.gz"
_REVISIT_TYPE = "warc/revisit"
_ENTRIES_PER_BATCH = 10_000
_MAX_PACKAGE_RECORDS = 200_000
_INDEX_SCHEMA = "package string, offset long, length long, url string, digest string, revisit boolean"
_PAGE_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, payload binary"
)


def write_packages(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = 100,
    package_bytes: int = 1 << 30,
) -> None:
    """Write one WARC record per row of ``pages`` (``page_id``, ``url``, ``html``) to a new ``folder``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is
    written as a response and its duplicates as revisits with no payload. Each task writes packages
    of up to about ``package_bytes``. The manifest lists only packages from successful task attempts.

    A null ``html`` becomes an empty payload, and long payloads are not truncated. A null ``url`` is
    written as ``about:blank``, and invalid URL characters are percent-encoded. Null ids sort last.
    Identical rows each get a record of the same type. Empty input produces no packages. Other
    columns are ignored.
    """
    df = pages.select(col("page_id").cast("long"), "url", text_bytes("html"))
    df = df.withColumn("digest", sha2("html", 256))
    duplicate_digests = (
        df.filter(F.length("html") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first_id"), count("*").alias("copies"))
        .filter("copies > 1 AND first_id IS NOT NULL")
    )
    records = (
        Lookup(duplicate_digests, ["digest"])
        .attach_to(df, "left")
        .selectExpr(
            "page_id",
            "make_valid_utf8(url) AS url",
            "IF(first_id IS NULL OR page_id = first_id, html, NULL) AS payload",
            "digest",
        )
    )
    storage = Storage(pages.sparkSession, folder)
    storage.make_folder(folder)
    write = partial(
        _write_partition,
        storage.uri(folder),
        captured_at.astimezone(UTC),
        package_bytes,
    )
    map_partitions(records, write, "name string").write.parquet(f"{folder}/{_MANIFEST}")


def list_packages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``package`` URIs in the folder's manifest, or of all WACZ files if it has none."""
    storage = Storage(spark, folder)
    manifest = f"{folder}/{_MANIFEST}"
    if storage.exists(manifest):
        names = spark.read.schema("name string").parquet(manifest)
        return names.select(
            concat_ws("/", lit(storage.uri(folder)), "name").alias("package")
        )
    files = spark.read.load(
        folder, "binaryFile", pathGlobFilter="*.wacz", recursiveFileLookup=True
    )
    return files.selectExpr("_metadata.file_path AS package")


def read_index(packages: DataFrame) -> DataFrame:
    """Return one row per indexed record, with its ``offset`` and ``length`` in its ``package``.

    Each row also has ``url``, ``digest`` and ``revisit``. The records themselves are not read.
    """
    repartitioned = packages.select("package").repartition(
        get_shuffle_partitions(packages), "package"
    )
    return map_partitions(repartitioned, _read_index_partition, _INDEX_SCHEMA)


def read_pages(packages: DataFrame, predicate: Column | None = None) -> DataFrame:
    """Range-read all records, or only those whose ``read_index`` row matches ``predicate``.

    Returns ``page_id`` (null if the record has none), ``url``, ``record_type`` and ``payload``. A
    revisit is resolved by digest to a response in any package, and gets that response's payload
    and its id as ``refers_to``. Both are null if no response matches. A corrupt package raises an
    error that includes its URI.
    """
    index = checkpoint(read_index(packages))
    selected = index if predicate is None else index.filter(predicate)
    originals = (
        index.filter("NOT revisit")
        .join(selected.filter("revisit").select("digest").distinct(), "digest")
        .groupBy("digest")
        .agg(F.min(struct("package", "offset", "length")).alias("place"))
        .selectExpr("digest", "true AS revisit", "to_json(place) AS original")
    )
    ranges = (
        Lookup(originals, ["digest", "revisit"])
        .attach_to(selected, "left")
        .selectExpr(
            "package",
            f"offset DIV {RANGE_BYTES} AS stretch",
            "offset",
            "length",
            "revisit",
            "original",
        )
    )
    ranges = ranges.repartition(get_shuffle_partitions(ranges), "package", "stretch")
    return map_partitions(
        ranges.sortWithinPartitions("package", "offset"), _read, _PAGE_SCHEMA
    )


def _write_partition(
    folder: str,
    captured_at: datetime,
    package_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    rows = (
        row
        for b in batches
        for part in slice_by_bytes(b["payload"])
        for row in b[part].to_pylist()
    )
    warc_date = f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"
    records = (Record.of_page(**row, date=warc_date) for row in rows)
    for first_record in records:
        name = f"{uuid.uuid4().hex}.wacz"
        fs, path = FileSystem.from_uri(f"{folder}/{name}")
        with fs.open_output_stream(path, buffer_size=1 << 20) as file:
            _write_package(file, chain([first_record], records), package_bytes)
        yield {"name": [name]}


def _write_package(
    file: pa.NativeFile, records: Iterator[Record], package_bytes: int
) -> None:
    """Write one package, consuming ``records`` until it reaches the size or record limit."""
    index_lines = []
    size = 0
    checksum = hashlib.sha256()
    with zipfile.ZipFile(file, "w") as package:
        with package.open(f"archive/{_WARC_NAME}", "w", force_zip64=True) as warc:
            for record in records:
                data = record.compressed()
                index_lines.append(_format_index_line(record, size, len(data)))
                size += warc.write(data)
                checksum.update(data)
                if size >= package_bytes or len(index_lines) >= _MAX_PACKAGE_RECORDS:
                    break
        index = "".join(sorted(index_lines)).encode()
        package.writestr("indexes/index.cdxj", index, zipfile.ZIP_DEFLATED, 1)
        checksums = checksum, hashlib.sha256(index)
        resources = [
            {
                "path": entry.filename,
                "bytes": entry.file_size,
                "hash": f"sha256:{sha.hexdigest()}",
            }
            for entry, sha in zip(package.infolist(), checksums)
        ]
        descriptor = {"profile": "data-package", "resources": resources}
        package.writestr("datapackage.json", json.dumps(descriptor))


def _format_index_line(record: Record, offset: int, length: int) -> str:
    """Format a CDXJ line: the URL key with its host reversed, the timestamp and JSON metadata."""
    url = record.fields["WARC-Target-URI"]
    host, _, path = url.lower().split("://", 1)[-1].partition("/")
    metadata = {
        "url": url,
        "mime": (
            _REVISIT_TYPE if record.fields["WARC-Type"] == "revisit" else "text/html"
        ),
        "digest": record.fields["WARC-Payload-Digest"],
        "filename": _WARC_NAME,
        "offset": offset,
        "length": length,
    }
    timestamp = "".join(filter(str.isdigit, record.fields["WARC-Date"]))
    return f"{','.join(reversed(host.split('.')))})/{path} {timestamp} {json.dumps(metadata)}\n"


@contextmanager
def _open_package(package: str) -> Iterator[pa.NativeFile]:
    fs, path = FileSystem.from_uri(package)
    with fs.open_input_file(path) as file:
        try:
            yield file
        except ArchiveError as error:
            raise ArchiveError(f"{package}: {error}") from error


def _read_index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for package in (uri for batch in batches for uri in batch["package"].to_pylist()):
        with _open_package(package) as file:
            for entries in batched(
                _iter_package_entries(ZipDirectory(file)), _ENTRIES_PER_BATCH
            ):
                yield {**_rows_to_columns(entries), "package": [package] * len(entries)}


def _iter_package_entries(directory: ZipDirectory) -> Iterator[dict]:
    """Yield a package's index entries, with offsets relative to the start of the package."""
    warc_ranges = {
        posixpath.basename(name): (directory.data_offset(member), member.size)
        for name, member in directory.members.items()
        if name.startswith("archive/") and member.method == STORED
    }
    index_names = [
        n
        for n in directory.members
        if n.removesuffix(".gz").endswith((".cdx", ".cdxj"))
    ]
    if not index_names:
        raise ArchiveError("there is no index")
    for name in index_names:
        for filename, entry in _parse_index(directory, name):
            start, size = warc_ranges.get(posixpath.basename(filename), (0, 0))
            if not 0 <= entry["offset"] < entry["offset"] + entry["length"] <= size:
                raise ArchiveError(f"{filename} is missing, compressed or too short")
            yield {**entry, "offset": start + entry["offset"]}


def _parse_index(directory: ZipDirectory, name: str) -> Iterator[tuple[str, dict]]:
    """Yield the WARC filename and entry of each line. The index is streamed, so it can be any size."""
    index = directory.open(directory.members[name])
    try:
        for line in gzip.open(index) if name.endswith(".gz") else index:
            if not line.strip() or line.startswith(b"!meta"):
                continue
            metadata = json.loads(line.split(b" ", 2)[2])
            entry = {
                "offset": int(metadata["offset"]),
                "length": int(metadata["length"]),
                "url": metadata.get("url"),
                "digest": metadata.get("digest"),
                "revisit": metadata.get("mime") == _REVISIT_TYPE,
            }
            yield metadata["filename"], entry
    except (
        EOFError,
        LookupError,
        TypeError,
        ValueError,
        gzip.BadGzipFile,
        zlib.error,
    ) as error:
        raise ArchiveError(f"{name} is damaged: {error!r}") from error


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    buffer, buffered_bytes = [], 0
    for page in _read_page_ranges(
        row for batch in batches for row in batch.to_pylist()
    ):
        buffer.append(page)
        buffered_bytes += len(page["payload"] or b"")
        if buffered_bytes >= BATCH_BYTES or len(buffer) >= _ENTRIES_PER_BATCH:
            yield _rows_to_columns(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield _rows_to_columns(buffer)


def _read_page_ranges(ranges: Iterator[dict]) -> Iterator[dict]:
    """Yield pages, coalescing the byte ranges in each block of a package into a single read."""

    @lru_cache(maxsize=16)
    def read_original(location: str) -> Record:
        package, offset, length = json.loads(location).values()
        with _open_package(package) as file:
            return Record.parse(file.read_at(length, offset))

    for (package, _), block in groupby(ranges, itemgetter("package", "stretch")):
        block = list(block)
        start = block[0]["offset"]
        end = max(row["offset"] + row["length"] for row in block)
        with _open_package(package) as file:
            data = file.read_at(end - start, start)
            for row in block:
                pos = row["offset"] - start
                record = Record.parse(data[pos : pos + row["length"]])
                original = row["original"] and read_original(row["original"])
                yield {
                    "page_id": record.page_id,
                    "url": record.field("WARC-Target-URI"),
                    "record_type": record.field("WARC-Type"),
                    "refers_to": original and original.page_id,
                    "payload": (
                        original and original.payload
                        if row["revisit"]
                        else record.payload
                    ),
                }


def _rows_to_columns(rows: Sequence[dict]) -> Columns:
    return {name: [row[name] for row in rows] for name in rows[0]}
