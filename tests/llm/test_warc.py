"""Test WARC round trips, deterministic output, file rolling and atomic commits."""

import gzip
import hashlib
from collections import Counter
from pathlib import Path

import pytest

from faretide.errors import StorageError
from faretide.llm import queries, statements
from faretide.llm.warc import WarcWriter, read_archive, resolve_revisits
from faretide.sources.files import SharedPath
from faretide.sources.scratch import inline_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    generate_text,
    query_duckdb,
    with_clashing_columns,
)
from tests.support import assert_same_rows, rows


def make_pages(spark, records):
    return with_clashing_columns(
        inline_table(spark, records, "page_id long, url string, html string")
    )


def read_archive_files(archive_dir):
    return {
        file.name: file.read_bytes()
        for file in sorted(Path(archive_dir).glob("*.warc.gz"))
    }


def test_query_matches_reference_sql(spark, corpus_dir):
    assert_same_rows(
        rows(queries.warc_round_trip(spark, corpus_dir)),
        query_duckdb(statements.WARC_ROUND_TRIP_SQL, corpus_dir),
    )


def test_edge_cases_round_trip_and_large_duplicates_revisit_max_page_id(
    spark, tmp_path
):
    large_html = "é" * 500
    small_html = "x" * 999
    fake_header = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"
    records = [
        (n, None, html)
        for n, html in enumerate(
            [
                *EDGE_CASE_TEXTS,
                fake_header,
                small_html,
                small_html,
                generate_text(1, 900_000),
            ]
        )
    ]
    duplicates = [
        (page_id, "http://a.test/é \r\nX: y", large_html)
        for page_id in [None, *range(100, 300), 299]
    ]
    WarcWriter(shards=3).write(make_pages(spark, records + duplicates), str(tmp_path))
    actual = resolve_revisits(
        read_archive(spark, str(tmp_path)), ["page_id", "payload"]
    ).collect()

    expected = [
        (page_id, "response", page_id, (html or "").encode())
        for page_id, _, html in [*records, duplicates[-1]]
    ]
    expected += [
        (page_id, "revisit", 299, large_html.encode())
        for page_id, *_ in duplicates[:-1]
    ]
    assert Counter(
        (row.page_id, row.record_type, *row.response) for row in actual
    ) == Counter(expected)
    assert all(
        row.payload_digest == hashlib.sha1(row.response.payload).hexdigest()
        for row in actual
    )
    assert len({row.record_id for row in actual}) == len(actual)
    assert {row.url for row in actual} == {
        "about:blank",
        "http://a.test/%C3%A9%20%0D%0AX:%20y",
    }


def test_files_are_sorted_rolled_and_independent_of_partitioning(spark, tmp_path):
    records = [
        (n, f"http://a.test/{n}", generate_text(n % 150, 250)) for n in range(200)
    ]
    writer = WarcWriter(shards=4, max_file_bytes=10_000)
    manifest = writer.write(make_pages(spark, records), str(tmp_path / "one"))
    writer.write(
        make_pages(spark, records[::-1]).repartition(7), str(tmp_path / "other")
    )

    files = read_archive_files(tmp_path / "one")
    assert files == read_archive_files(tmp_path / "other")
    assert (
        len({name[:6] for name in files}) == 4
        and len(files) > 12
        and max(map(len, files.values())) <= 10_000
    )
    expected_manifest = [
        (name, len(content), hashlib.sha256(content).hexdigest())
        for name, content in files.items()
    ]
    assert sorted(rows(manifest, "file", "bytes", "sha256")) == expected_manifest
    lines = gzip.decompress(b"".join(files.values())).split(b"\r\n")
    assert [int(line[9:]) for line in lines if line.startswith(b"Page-ID: ")] == list(
        range(200)
    )


def test_archive_commit_is_atomic_and_rejects_overwrite(spark, tmp_path, monkeypatch):
    def crash(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(SharedPath, "rename", crash)
        WarcWriter().write(make_pages(spark, [(1, None, "first try")]), str(tmp_path))
    assert not (tmp_path / "manifest").exists()

    WarcWriter().write(make_pages(spark, [(1, None, "second try")]), str(tmp_path))
    with pytest.raises(StorageError):
        WarcWriter().write(make_pages(spark, []), str(tmp_path))
    assert rows(read_archive(spark, str(tmp_path)), "payload") == [(b"second try",)]


def test_corrupt_record_raises_on_read(spark, tmp_path):
    WarcWriter().write(make_pages(spark, [(1, None, "original")]), str(tmp_path))
    # Simulate corruption by modifying the stored payload.
    ((name, content),) = read_archive_files(tmp_path).items()
    (tmp_path / name).write_bytes(
        gzip.compress(gzip.decompress(content).replace(b"original", b"tampered"))
    )
    with pytest.raises(Exception, match="is damaged"):
        read_archive(spark, str(tmp_path)).collect()


def test_empty_input_writes_empty_archive(spark, tmp_path):
    assert rows(WarcWriter().write(make_pages(spark, []), str(tmp_path))) == []
    assert rows(resolve_revisits(read_archive(spark, str(tmp_path)), ["page_id"])) == []
