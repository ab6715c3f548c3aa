"""Test WARC writing, the on-disk record format and reading, using synthetic pages."""

from __future__ import annotations

import gzip
import hashlib

import pytest
from pyspark.errors import PythonException

from reticent.llm.warc import coalesce_ranges, write_archive
from tests.llm.corpus import (
    sort_rows,
    generate_text,
    collect_sorted,
    with_conflicting_columns,
)

_LARGE, _SMALL = "é" * 500, "s" * 999
_PAGES = [
    (1, "https://a.example/1", _LARGE),
    (7, "https://a.example/7", _LARGE),
    (3, None, _LARGE),
    (None, "https://a.example/no-id", _LARGE),
    (4, "https://a.example/4", _SMALL),
    (5, "https://a.example/5", _SMALL),
    (
        8,
        "https://a.example/x\r\nWARC-Type: revisit",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n",
    ),
    (9, "", None),
    (10, "https://ü.example/", ""),
    (11, "https://a.example/twice", generate_text(1, 300)),
    (11, "https://a.example/twice", generate_text(1, 300)),
    (12, "https://a.example/long", generate_text(2, 400_000)),
    *(
        (page_id, f"https://b.example/{page_id}", generate_text(page_id, 40))
        for page_id in range(20, 60)
    ),
]


def _make_pages(spark, rows):
    return spark.createDataFrame(
        rows, "page_id long, url string, html string"
    ).coalesce(2)


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("web") / "my archive"
    return write_archive(
        with_conflicting_columns(_make_pages(spark, _PAGES)),
        str(archive_dir),
        file_bytes=9000,
    )


def test_record_metadata_matches_input_pages(archive):
    expected = []
    for page_id, _, html in _PAGES:
        payload = (html or "").encode()
        refers_to = 7 if html == _LARGE and page_id != 7 else None
        record_type = "revisit" if refers_to else "response"
        expected.append(
            (
                page_id,
                len(payload),
                hashlib.sha1(payload).hexdigest(),
                record_type,
                refers_to,
            )
        )
    assert collect_sorted(
        archive.read(archive.index).drop("url", "payload")
    ) == sort_rows(expected)


def test_pages_round_trip(archive):
    assert collect_sorted(archive.pages()) == sort_rows(
        (n, url, html or "") for n, url, html in _PAGES
    )


def test_selected_revisit_resolves_to_response_payload(archive):
    selected = archive.pages("page_id IN (1, 31)")
    assert collect_sorted(selected, "page_id", "html") == [
        (1, _LARGE),
        (31, generate_text(31, 40)),
    ]


def test_index_ranges_are_contiguous_and_contain_complete_records(archive):
    end_offsets: dict[str, int] = {}
    for entry in archive.index.orderBy("offset").collect():
        assert entry.offset == end_offsets.get(entry.file, 0)
        end_offsets[entry.file] = entry.offset + entry.length
        with open(f"{archive.folder}/records/{entry.file}", "rb") as file:
            record = gzip.decompress(
                file.read()[entry.offset : end_offsets[entry.file]]
            )
        header, block = record.split(b"\r\n\r\n", 1)
        header_lines = header.decode().split("\r\n")
        assert header_lines[0] == "WARC/1.1" and block.endswith(b"\r\n\r\n")
        assert f"Content-Length: {len(block) - 4}" in header_lines
        type_headers = [line for line in header_lines if line.startswith("WARC-Type")]
        assert type_headers == [f"WARC-Type: {entry.record_type}"]
    assert len(end_offsets) > 2


def test_reads_only_selected_ranges_and_detects_corruption(spark, tmp_path):
    archive = write_archive(_make_pages(spark, _PAGES[-6:]), str(tmp_path))
    entry = archive.index.filter("page_id = 55").first()
    # Deliberately corrupt one record.
    with open(tmp_path / "records" / entry.file, "r+b") as file:
        file.seek(entry.offset)
        file.write(b"?" * entry.length)
    assert archive.read(archive.index.filter("page_id != 55")).count() == 5
    with pytest.raises(PythonException):
        archive.read(archive.index).collect()


def test_coalesces_nearby_ranges_up_to_max_bytes():
    entries = [
        {"offset": offset, "length": 10} for offset in (0, 10, 25, 41, 51, 61, 71, 81)
    ]
    requests = coalesce_ranges(entries, max_gap=5, max_bytes=40)
    offsets = [[entry["offset"] for entry in request] for request in requests]
    assert offsets == [[0, 10, 25], [41, 51, 61, 71], [81]]


def test_empty_input_produces_empty_archive(spark, tmp_path):
    assert write_archive(_make_pages(spark, []), str(tmp_path)).pages().collect() == []
