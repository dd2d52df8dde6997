import gzip
import io
import json
import random
import tracemalloc
import zipfile

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from lendmill.llm.web_archive import (
    list_packages,
    read_index,
    read_pages,
    write_packages,
)
from lendmill.llm.zip_directory import ArchiveError, ZipDirectory
from tests.llm.samples import make_prose, with_conflicting_columns
from tests.samples import at, create_dataframe
from tests.support import assert_same_rows


def make_zip(
    members: dict[str, bytes], deflated: tuple = (), comment: bytes = b""
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        archive.comment = comment
        for name, content in members.items():
            archive.writestr(
                name, content, zipfile.ZIP_DEFLATED if name in deflated else None
            )
    return buffer.getvalue()


def make_archive(spark, output_dir, rows, **options):
    pages_df = create_dataframe(
        spark, "page_id long, url string, html string", rows
    ).repartition(3)
    write_packages(
        with_conflicting_columns(pages_df), str(output_dir), at(1), **options
    )
    return list_packages(spark, str(output_dir))


class TestZipDirectory:
    MEMBERS = {
        "a": b"first" * 9,
        "dir/é": b"second" * 50,
        "empty": b"",
        "z": b"PK\x05\x06" * 9,
    }

    @pytest.mark.parametrize(
        "limit", [zipfile.ZIP64_LIMIT, 60, 0], ids=["zip", "mixed", "zip64"]
    )
    @pytest.mark.parametrize(
        "comment", [b"", b"PK\x05\x06" + b"x" * 65_000], ids=["", "comment"]
    )
    def test_locates_members(self, monkeypatch, limit, comment):
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", limit)
        data = bytearray(make_zip(self.MEMBERS, ("dir/é",), comment))
        if limit < 100:
            # Simulate a file over 4 GB, where only the ZIP64 record locates the central directory.
            end = len(data) - len(comment)
            data[end - 10 : end - 2] = b"\xff" * 8
        directory = ZipDirectory(pa.BufferReader(bytes(data)))
        assert {
            name: directory.read(m) for name, m in directory.members.items()
        } == self.MEMBERS
        assert data[directory.data_offset(directory.members["a"]) :].startswith(
            b"first"
        )

    @pytest.mark.parametrize("deflated", [(), ("index",)], ids=["stored", "deflated"])
    def test_streams_large_member_with_bounded_memory(self, deflated):
        line, line_count = b"x" * 999 + b"\n", 40_000
        directory = ZipDirectory(
            pa.BufferReader(make_zip({"index": line * line_count}, deflated))
        )
        tracemalloc.start()
        try:
            match_count = sum(
                actual == line for actual in directory.open(directory.members["index"])
            )
            _, peak_bytes = tracemalloc.get_traced_memory()
        finally:
            tracemalloc.stop()
        assert match_count == line_count and peak_bytes < 8 << 20

    def test_corrupt_zip_raises_archive_error(self):
        data = make_zip(self.MEMBERS)
        for corrupt_data in (
            b"",
            data[:-1],
            data[5:],
            data.replace(b"first", b"wrong"),
        ):
            with pytest.raises(ArchiveError):
                directory = ZipDirectory(pa.BufferReader(corrupt_data))
                directory.read(directory.members["a"])


@pytest.mark.parametrize("large", [False, True], ids=["small", "large"])
def test_round_trip_preserves_pages(spark, tmp_path, request, large):
    if large:
        request.getfixturevalue("as_if_large")
    rng = random.Random(17)
    shared_html = "é" * 50
    duplicate_html = make_prose(rng, 9)
    large_html = rng.randbytes(5 << 20).hex()
    warc_like_html = "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n\x00"
    standalone_payloads = [None, "", "x" * 99, "x" * 99, warc_like_html, large_html]
    responses = [
        *enumerate(standalone_payloads, 10),
        (-3, shared_html),
        *[(5, duplicate_html)] * 2,
        (None, make_prose(rng, 9)),
    ]
    revisits = [(page_id, shared_html) for page_id in (0, 1, None, *range(100, 130))]
    rows = [
        (page_id, "http://example.com/a b\r\n", html)
        for page_id, html in responses + revisits
    ]

    pages_df = read_pages(
        make_archive(spark, tmp_path / "a folder", rows, package_bytes=2000)
    )

    url = "http://example.com/a%20b%0D%0A"
    expected = [
        (n, url, "response", None, (html or "").encode()) for n, html in responses
    ]
    expected += [(n, url, "revisit", -3, html.encode()) for n, html in revisits]
    assert_same_rows(pages_df, expected)


def test_package_opens_with_stdlib_and_deduplicates_payloads(spark, tmp_path):
    make_archive(spark, tmp_path, [(n, None, "payload " * 20) for n in range(9)])
    records = b""
    for path in tmp_path.glob("*.wacz"):
        with zipfile.ZipFile(path) as package:
            assert package.testzip() is None
            records += gzip.decompress(package.read("archive/data.warc.gz"))
    assert records.count(b"WARC/1.1\r\n") == 9 and records.count(b"payload " * 20) == 1


def test_looks_up_single_record_and_ignores_partial_files_from_failed_tasks(
    spark, tmp_path
):
    make_archive(
        spark, tmp_path, [(n, f"http://example.com/{n}", "x" * 100) for n in range(9)]
    )
    (tmp_path / "killed.wacz").write_bytes(b"half a package")
    packages = list_packages(spark, str(tmp_path))
    assert read_index(packages).count() == 9
    matched_df = read_pages(packages, col("url").endswith("/7"))
    assert_same_rows(matched_df.drop("url"), [(7, "revisit", 0, b"x" * 100)])


def test_empty_input_returns_no_pages(spark, tmp_path):
    assert read_pages(make_archive(spark, tmp_path, [])).collect() == []


class TestPackagesOfOtherWriters:
    @staticmethod
    def members() -> dict[str, bytes]:
        """Build an uncompressed WARC, a gzipped WARC and a gzipped index covering both."""
        header_template = b"WARC/1.0\r\nwarc-type: %s\r\ncontent-length: %d\r\n\r\n"
        plain_record = header_template % (b"resource", 5) + b"hello\r\n\r\n"
        orphan_revisit = gzip.compress(header_template % (b"revisit", 0) + b"\r\n\r\n")
        entries = [
            {"filename": "a.warc", "offset": "4", "length": str(len(plain_record))},
            {
                "filename": "b.warc.gz",
                "offset": 0,
                "length": len(orphan_revisit),
                "mime": "warc/revisit",
            },
        ]
        index = "".join(
            f"com,example)/ 2024 {json.dumps(entry)}\n" for entry in entries
        )
        return {
            "indexes/index.cdx.gz": gzip.compress(index.encode()),
            "archive/a.warc": b"skip" + plain_record,
            "archive/b.warc.gz": orphan_revisit,
        }

    def test_reads_records(self, spark, tmp_path, monkeypatch):
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 0)
        (tmp_path / "a crawl.wacz").write_bytes(make_zip(self.members()))
        records_df = read_pages(list_packages(spark, str(tmp_path))).select(
            "record_type", "payload"
        )
        assert_same_rows(records_df, [("resource", b"hello"), ("revisit", None)])

    # Synthetic indexes, deliberately corrupted for this test.
    @pytest.mark.parametrize(
        "index",
        [
            b"plain",
            gzip.compress(b"\n" * 99)[:-9],
            *map(gzip.compress, (b"a 1 {", b"a 1 {}")),
        ],
        ids=["not gzip", "cut off", "not JSON", "no offset"],
    )
    def test_corrupt_index_error_includes_package_name(self, spark, tmp_path, index):
        members = {**self.members(), "indexes/index.cdx.gz": index}
        (tmp_path / "crawl.wacz").write_bytes(make_zip(members))
        with pytest.raises(
            Exception, match="crawl.wacz: indexes/index.cdx.gz is damaged"
        ):
            read_index(list_packages(spark, str(tmp_path))).collect()

    def test_rejects_deflated_warc_member(self, spark, tmp_path):
        (tmp_path / "crawl.wacz").write_bytes(
            make_zip(self.members(), ("archive/a.warc",))
        )
        with pytest.raises(
            Exception, match="crawl.wacz: a.warc is missing, compressed"
        ):
            read_pages(list_packages(spark, str(tmp_path)))
