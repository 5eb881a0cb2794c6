import gzip
import hashlib
import io
import json
import zipfile
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from logwright.llm import web_archives
from logwright.llm.warc import format_record, parse_record
from logwright.llm.zip_directory import CorruptArchiveError, inflate, read_directory
from logwright.sources.literals import create_literal_df
from tests.llm.support import with_placeholder_columns
from tests.support.compare import assert_rows

PAGE_SCHEMA = "page_id long, url string, html string"
MEMBERS = {
    "plain.txt": b"stored",
    "empty": b"",
    "földer/packed.txt": b"deflated " * 300_000,
}


def make_zip(members, deflated=(), comment=b"") -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as zip_file:
        zip_file.comment = comment
        for name, data in members.items():
            zip_file.writestr(
                name,
                data,
                zipfile.ZIP_DEFLATED if name in deflated else zipfile.ZIP_STORED,
            )
    return buffer.getvalue()


def read_zip_members(archive: pa.NativeFile) -> dict[str, bytes]:
    return {
        member.name: b"".join(member.chunks(archive))
        for member in read_directory(archive)
    }


@pytest.mark.parametrize("wide", [False, True])
@pytest.mark.parametrize("comment", [b"", b"PK\x05\x06" + bytes(40)])
def test_reads_members_of_standard_and_zip64_archives(monkeypatch, wide, comment):
    if wide:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 4)
    content = make_zip(MEMBERS, ["földer/packed.txt"], comment)
    assert (b"PK\x06\x06" in content) == wide
    assert read_zip_members(pa.BufferReader(content)) == MEMBERS


def test_reads_member_at_offset_beyond_4_gib(tmp_path):
    with open(tmp_path / "sparse.zip", "wb") as file:
        file.seek(5 << 30)
        with zipfile.ZipFile(file, "w") as zip_file:
            zip_file.writestr("far", b"away")
    with pa.OSFile(str(tmp_path / "sparse.zip")) as archive:
        assert read_zip_members(archive) == {"far": b"away"}


def test_reads_directory_with_zero_or_more_than_65535_members():
    assert (
        len(
            read_directory(
                pa.BufferReader(make_zip({str(i): b"" for i in range(66_000)}))
            )
        )
        == 66_000
    )
    assert read_directory(pa.BufferReader(make_zip({}))) == []


def test_corrupt_input_raises_corrupt_archive_error():
    # All of these inputs are intentionally corrupt.
    for content in (
        b"",
        b"not a zip file" * 9,
        make_zip(MEMBERS)[:-3],
        make_zip(MEMBERS).replace(b"PK\x01\x02", b"XXXX"),
    ):
        with pytest.raises(CorruptArchiveError):
            read_directory(pa.BufferReader(content))
    with pytest.raises(CorruptArchiveError):
        parse_record(format_record(1, "u", "d", b"payload", "0")[:-8])
    with pytest.raises(CorruptArchiveError):
        list(inflate([gzip.compress(b"cut short")[:-4]], 31))


def test_edge_case_pages_round_trip(spark, tmp_path):
    # Synthetic pages; one has a payload that mimics a WARC record and a line break in its URL.
    duplicate_html = "é" * 50
    fake_record = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x00"
    rows = [
        (9, "http://a/", duplicate_html),
        (-4, None, duplicate_html),
        (9, "http://a/", duplicate_html),
        (None, "", duplicate_html),
        (5, "u", None),
    ]
    rows += [
        (6, "u", "s" * 99),
        (7, "u", "s" * 99),
        (8, "a\r\nWARC-Type: x", fake_record),
        (10, "u", "long " * 1_200_000),
    ]
    output_dir = str(tmp_path / "with space")
    pages_df = with_placeholder_columns(
        create_literal_df(spark, rows, PAGE_SCHEMA).coalesce(2),
        "digest",
        "original",
        "payload",
    )
    archives_df = web_archives.write_archives(
        pages_df, output_dir, records_per_package=2
    )
    assert archives_df.count() == 5

    records_df = web_archives.read_records(
        web_archives.read_index(web_archives.list_archives(spark, output_dir))
    )
    expected = [
        (n, (html or "").encode(), -4 if html == duplicate_html and n != -4 else None)
        for n, _, html in rows
    ]
    assert_rows(
        web_archives.resolve_revisits(records_df, "payload").select(
            "page_id", "payload", "refers_to"
        ),
        expected,
    )
    for path in Path(output_dir).iterdir():
        with zipfile.ZipFile(path) as zip_file:
            for resource in json.loads(zip_file.read("datapackage.json"))["resources"]:
                assert (
                    resource["hash"]
                    == "sha256:"
                    + hashlib.sha256(zip_file.read(resource["path"])).hexdigest()
                )
    with pytest.raises(FileExistsError):
        web_archives.write_archives(pages_df, output_dir)


def test_parses_only_requested_byte_ranges_of_third_party_wacz(spark, tmp_path):
    # Synthetic WACZ file whose first index entry points to invalid data.
    record = b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Target-URI:\r\n wanted\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"
    entries = [("broken", "a.warc", 0, 7), ("wanted", "a.warc", 7, len(record))]
    entries.append(("wanted", "b.warc.gz", 0, len(gzip.compress(record))))
    keys = ("url", "filename", "offset", "length")
    lines = [
        f"key 2020 {json.dumps(dict(zip(keys, map(str, entry), strict=True)))}\n".encode()
        for entry in entries
    ]
    members = {
        "indexes/a.cdx.gz": b"".join(map(gzip.compress, [b"!meta 0 {}\n", *lines[:2]])),
        "indexes/b.cdxj": lines[2].strip(),
        "archive/a.warc": b"garbage" + record,
        "archive/b.warc.gz": gzip.compress(record),
    }
    (tmp_path / "foreign.wacz").write_bytes(make_zip(members, ["indexes/b.cdxj"]))
    archives_df = create_literal_df(
        spark, [(str(tmp_path / "foreign.wacz"),)] * 2 + [(None,)], "archive string"
    )
    index_df = web_archives.read_index(archives_df)
    records_df = web_archives.read_records(index_df.where("url = 'wanted'")).select(
        "record_type", "url", "payload"
    )
    assert_rows(records_df, [("resource", "wanted", b"hi")] * 2)
    with pytest.raises(PythonException, match="foreign.wacz"):
        web_archives.read_records(index_df).collect()


def test_single_archive_is_read_across_multiple_partitions(spark, output):
    pages_df = spark.range(300, numPartitions=1).selectExpr(
        "id AS page_id", "'u' AS url", "string(id) AS html"
    )
    records_df = web_archives.read_records(
        web_archives.read_index(web_archives.write_archives(pages_df, output)), 5000
    )
    partition_ids = records_df.selectExpr("spark_partition_id()").collect()
    assert len(partition_ids) == 300 and len(set(partition_ids)) > 3
