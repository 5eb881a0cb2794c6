"""Read and write WACZ web archives: ZIP packages with WARC files under `archive/` and CDXJ indexes under `indexes/`.

WARC members are stored without ZIP compression, so an index entry and the ZIP directory together give a byte range in
the package. Reading therefore has two steps, `read_index` and `read_records`, with optional filtering in between.
Nothing is extracted, and many tasks can read one large package in parallel. Tasks open packages through `pyarrow.fs`.
"""

import gzip
import hashlib
import itertools
import json
import posixpath
import re
import uuid
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, lit, sha2, when

from logwright.llm.batches import (
    CHUNK_BYTES,
    Columns,
    chunks_of,
    map_arrow_partitions,
    null_to_empty,
    get_shuffle_partitions,
)
from logwright.llm.warc import format_record, parse_record, target_uri
from logwright.llm.zip_directory import (
    STORED,
    CorruptArchiveError,
    Member,
    inflate,
    read_directory,
)
from logwright.operators.lookup import Lookup
from logwright.sources import filesystem
from logwright.sources.scratch import materialize

RECORDS_PER_PACKAGE = 100_000
MIN_REVISIT_BYTES = 100

RECORD_SCHEMA = (
    "record_id string, record_type string, page_id long, url string, date string, refers_to_record string, "
    "payload binary"
)

_WARC_MEMBER = "archive/data.warc.gz"
_INDEX_MEMBER = "indexes/index.cdxj"
_INDEX_NAME = re.compile(r"indexes/.*\.cdxj?(\.gz)?")
_INDEX_ROWS_PER_BATCH = 10_000
_MAX_READ_GAP_BYTES = 64 << 10


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    records_per_package: int = RECORDS_PER_PACKAGE,
) -> DataFrame:
    """Write one record per `page_id, url, html` row to a new or empty folder and return each package's `archive` URI.

    The payload is the UTF-8 HTML, or empty for null. Payloads of at least `min_revisit_bytes` are deduplicated: the
    smallest non-null `page_id` is written as a response and the others as revisits of it. Duplicate rows are all
    written, a missing URL becomes `about:blank`, and other columns are ignored.

    Each package is moved to its final path only once complete, and a retried task overwrites its own packages.
    """
    spark = pages.sparkSession
    if filesystem.list_child_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    filesystem.make_folder(spark, folder)
    folder = filesystem.qualify_uri(spark, folder)
    captured_at = (captured_at or datetime.now(UTC)).astimezone(UTC)

    payloads = pages.select(
        "page_id", "url", null_to_empty("html").cast("binary").alias("payload")
    )
    with_digests = payloads.withColumn("digest", sha2("payload", 256))
    duplicates = (
        with_digests.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("original"), count("*").alias("copies"))
        .where(col("copies") > 1)
    )
    refers_to = when(~col("original").eqNullSafe(col("page_id")), col("original"))
    records = Lookup(
        materialize(duplicates.drop("copies"), "repeated-payloads"), "digest"
    ).attach(with_digests)
    records = records.withColumns(
        {"refers_to": refers_to, "payload": when(refers_to.isNull(), col("payload"))}
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        rows = (
            row
            for batch in batches
            for chunk_slice in chunks_of(batch["payload"])
            for row in batch[chunk_slice].to_pylist()
        )
        for package_number, first_row in enumerate(rows):
            uri = f"{folder}/pages-{TaskContext.get().partitionId():06d}-{package_number:04d}.wacz"
            _write_package(
                uri,
                itertools.chain(
                    [first_row], itertools.islice(rows, records_per_package - 1)
                ),
                captured_at,
            )
            yield [[uri]]

    return materialize(
        map_arrow_partitions(
            records.drop("original"), write_partition, "archive string"
        ),
        "archives",
    )


def _write_package(uri: str, rows: Iterable[dict], captured_at: datetime) -> None:
    date = f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"
    timestamp = f"{captured_at:%Y%m%d%H%M%S}"
    index_lines: list[bytes] = []

    def serialize_records() -> Iterator[bytes]:
        offset = 0
        for row in rows:
            record = gzip.compress(
                format_record(date=date, **row), compresslevel=1, mtime=0
            )
            entry = {
                "url": target_uri(row["url"]),
                "mime": "text/html" if row["refers_to"] is None else "warc/revisit",
                "status": 200,
                "digest": f"sha256:{row['digest']}",
                "offset": offset,
                "length": len(record),
                "filename": posixpath.basename(_WARC_MEMBER),
            }
            index_lines.append(
                f"{_sort_key(entry['url'])} {timestamp} {json.dumps(entry)}\n".encode()
            )
            offset += len(record)
            yield record

    fs, path = FileSystem.from_uri(uri)
    temp_path = f"{path}.{uuid.uuid4().hex}.partial"
    with fs.open_output_stream(temp_path, buffer_size=1 << 20) as out, zipfile.ZipFile(
        out, "w"
    ) as package:
        resources = [_write_member(package, _WARC_MEMBER, serialize_records())]
        resources.append(_write_member(package, _INDEX_MEMBER, sorted(index_lines)))
        manifest = {
            "profile": "data-package",
            "wacz_version": "1.1.1",
            "created": date,
            "resources": resources,
        }
        _write_member(package, "datapackage.json", [json.dumps(manifest).encode()])
    fs.move(temp_path, path)


def _write_member(package: zipfile.ZipFile, name: str, chunks: Iterable[bytes]) -> dict:
    digest, size = hashlib.sha256(), 0
    with package.open(zipfile.ZipInfo(name), "w", force_zip64=True) as member:
        for chunk in chunks:
            digest.update(chunk)
            size += member.write(chunk)
    return {
        "name": posixpath.basename(name),
        "path": name,
        "hash": f"sha256:{digest.hexdigest()}",
        "bytes": size,
    }


def _sort_key(url: str) -> str:
    """Return a SURT-style index key: the host labels in reverse order, followed by the path and query."""
    host, _, path_and_query = (
        url.lower().split("://", 1)[-1].partition("#")[0].partition("/")
    )
    return (
        f"{','.join(reversed(host.removeprefix('www.').split('.')))})/{path_and_query}"
    )


def list_archives(
    spark: SparkSession, folder: str, pattern: str = "*.wacz"
) -> DataFrame:
    """Recursively list the `archive` URIs of the packages in a folder, without opening them."""
    files = spark.read.load(
        folder, format="binaryFile", pathGlobFilter=pattern, recursiveFileLookup=True
    )
    return files.select(col("_metadata.file_path").alias("archive"))


@contextmanager
def _open_archive(uri: str) -> Iterator[pa.NativeFile]:
    fs, path = FileSystem.from_uri(uri)
    with fs.open_input_file(path) as package:
        try:
            yield package
        except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as error:
            raise CorruptArchiveError(f"{uri}: {error}") from error


def read_index(archives: DataFrame) -> DataFrame:
    """Return `archive, offset, length, url, mime, digest` per indexed record, with `offset` relative to the package.

    Indexes are streamed and may be uncompressed, deflated or gzipped. Duplicate URIs are read once and null URIs are
    skipped. A corrupt package, or one with records but no index, fails the job with an error that includes its URI.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for uri in (uri for batch in batches for uri in batch["archive"].to_pylist()):
            with _open_archive(uri) as package:
                entries = _iter_index_entries(package)
                while chunk := list(itertools.islice(entries, _INDEX_ROWS_PER_BATCH)):
                    yield [[uri] * len(chunk), *zip(*chunk, strict=True)]

    uris = (
        archives.select("archive")
        .dropna()
        .repartition(get_shuffle_partitions(archives.sparkSession), "archive")
        .distinct()
    )
    return map_arrow_partitions(
        uris,
        read_partition,
        "archive string, offset long, length long, url string, mime string, digest string",
    )


def _iter_index_entries(package: pa.NativeFile) -> Iterator[tuple]:
    members = [member for member in read_directory(package) if member.size]
    warcs = {
        member.name.removeprefix("archive/"): member
        for member in members
        if member.name.startswith("archive/")
    }
    indexes = [member for member in members if _INDEX_NAME.fullmatch(member.name)]
    if warcs and not indexes:
        raise CorruptArchiveError("There is no index")
    data_offsets = {
        name: member.data_offset(package)
        for name, member in warcs.items()
        if member.method == STORED
    }
    for index in indexes:
        for line in _iter_member_lines(package, index):
            if not line.strip() or line.startswith(b"!meta "):
                continue
            entry = json.loads(line.split(b" ", 2)[-1])
            name, offset, length = (
                entry.get("filename"),
                int(entry.get("offset", -1)),
                int(entry.get("length", 0)),
            )
            if (
                name not in data_offsets
                or not 0 <= offset < offset + length <= warcs[name].size
            ):
                raise CorruptArchiveError(
                    f"An entry of {index.name} points outside the stored WARC members"
                )
            yield data_offsets[name] + offset, length, entry.get("url"), entry.get(
                "mime"
            ), entry.get("digest")


def _iter_member_lines(package: pa.NativeFile, member: Member) -> Iterator[bytes]:
    chunks, partial_line = member.chunks(package), b""
    for chunk in (
        inflate(chunks, 16 + zlib.MAX_WBITS) if member.name.endswith(".gz") else chunks
    ):
        *lines, partial_line = (partial_line + chunk).split(b"\n")
        yield from lines
    yield partial_line


def read_records(index: DataFrame, split_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Read the record referenced by each index row, returning rows with `RECORD_SCHEMA`.

    Packages are distributed across tasks in splits of `split_bytes`. Nearby records are coalesced into one range read.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        entries = (
            row
            for batch in batches
            for row in zip(*batch.to_pydict().values(), strict=True)
        )
        for uri, rows in itertools.groupby(entries, key=lambda row: row[0]):
            with _open_archive(uri) as package:
                for spans in _group_nearby_spans(
                    ((offset, offset + length) for _, offset, length in rows),
                    split_bytes,
                ):
                    base_offset = spans[0][0]
                    data = package.read_at(
                        max(stop for _, stop in spans) - base_offset, base_offset
                    )
                    records = [
                        parse_record(data[start - base_offset : stop - base_offset])
                        for start, stop in spans
                    ]
                    yield list(zip(*records, strict=True))

    ranges = index.select("archive", "offset", "length")
    splits = ranges.repartition(
        get_shuffle_partitions(index.sparkSession),
        "archive",
        floor(col("offset") / split_bytes),
    )
    return map_arrow_partitions(
        splits.sortWithinPartitions("archive", "offset"), read_partition, RECORD_SCHEMA
    )


def _group_nearby_spans(
    spans: Iterable[tuple[int, int]], max_bytes: int
) -> Iterator[list[tuple[int, int]]]:
    group: list[tuple[int, int]] = []
    for start, stop in spans:
        if group and (
            start - group[-1][1] > _MAX_READ_GAP_BYTES or stop - group[0][0] > max_bytes
        ):
            yield group
            group = []
        group.append((start, stop))
    yield group


def resolve_revisits(records: DataFrame, *inherited_cols: str) -> DataFrame:
    """Copy `inherited_cols` from each response to its revisits, and add the response's `page_id` as `refers_to`.

    These columns are null if the response is missing from `records`. Only revisits are joined, and adaptive query
    execution handles skew from heavily duplicated pages. `records` is scanned several times, so materialize it first.
    """
    records = records.drop("refers_to")
    is_revisit = col("record_type").eqNullSafe("revisit")
    originals = records.where(~is_revisit)
    targets = originals.dropDuplicates(["record_id"]).select(
        col("record_id").alias("refers_to_record"),
        col("page_id").alias("refers_to"),
        *inherited_cols,
    )
    revisits = (
        records.where(is_revisit)
        .drop(*inherited_cols)
        .join(targets, "refers_to_record", "left")
    )
    return originals.withColumn("refers_to", lit(None).cast("long")).unionByName(
        revisits
    )
