"""Tests for WARC archives: lossless round trips and lookups that read only the required files."""

import gzip
import os
from pathlib import Path

import pytest
from pyspark import TaskContext

from enrichflow.llm import warc
from enrichflow.llm.capture_index import url_key
from enrichflow.llm.queries import warc_round_trip
from enrichflow.llm.queries_sql import ARCHIVED_PAGES
from enrichflow.llm.warc import ArchiveLayout, read_archive, read_sites, write_archive
from tests.llm.corpus import EDGE_CASE_TEXTS, random_text, with_conflicting_columns
from tests.support import assert_matches_sql, to_multiset, evaluate_expression, settings

SMALL_ARCHIVE_LAYOUT = ArchiveLayout(file_bytes=20_000, block_lines=7)


def make_pages(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "page_id bigint, url string, html string")
    )


def test_url_keys_start_with_reversed_host(spark):
    expected_keys = {
        "https://WWW.Example.org:443/A?b=1#c": "org,example)/A?b=1",
        "http://me@m.example.org:8080": "org,example,m:8080)/",
        "example.org/a b\n": "org,example)/a%20b%20",
        None: ")/",
    }
    assert evaluate_expression(spark, url_key, list(expected_keys)) == list(
        expected_keys.values()
    )


def test_report_matches_reference_sql(spark, small_tables):
    assert_matches_sql(
        warc_round_trip(spark, small_tables), ARCHIVED_PAGES, small_tables
    )


def test_edge_case_pages_round_trip_exactly(spark, folder):
    # The second URL and the payload with a WARC header are crafted to mimic WARC record syntax.
    urls = [
        None,
        "http://a.example/\r\nWARC-Type: revisit",
        "",
        "http://é.example/🌱  ",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "\r\n\r\nWARC/1.1\r\n\r\n",
        "x" * 99,
        "x" * 99,
        random_text("long", 200_000),
    ]
    shared_payload = "é" * 50
    responses = [
        (page_id, urls[page_id % 4], text) for page_id, text in enumerate(texts)
    ]
    responses += [(100, "http://hot.example", shared_payload)] * 2 + [
        (None, "http://b.example", shared_payload)
    ]
    revisits = [
        (page_id, "http://hot.example", shared_payload) for page_id in range(101, 400)
    ]
    pages_df = make_pages(spark, revisits + responses)
    archive_dir = folder / "an archive"
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_archive(pages_df, archive_dir, layout=SMALL_ARCHIVE_LAYOUT)

    columns = ("page_id", "record_type", "refers_to", "string(payload)")
    result = read_archive(pages_df, archive_dir).selectExpr(*columns)
    assert to_multiset(result) == to_multiset(
        [(page_id, "response", None, html or "") for page_id, _, html in responses]
        + [(page_id, "revisit", 100, shared_payload) for page_id, _, _ in revisits]
    )
    file_contents = [
        gzip.decompress(file.read_bytes())
        for file in Path(archive_dir.path).rglob("*.warc.gz")
    ]
    assert len(file_contents) > 4
    assert all(
        content.startswith(b"WARC/1.1\r\nWARC-Type: warcinfo")
        for content in file_contents
    )
    assert b"".join(file_contents).count(shared_payload.encode()) == 3
    with pytest.raises(FileExistsError):
        write_archive(pages_df, archive_dir)


def test_lookup_reads_only_matching_file_and_detects_corruption(spark, folder):
    rows = [
        (n, f"http://site{n % 9}.example/{n}", random_text(n, 99)) for n in range(300)
    ]
    write_archive(make_pages(spark, rows), folder, layout=SMALL_ARCHIVE_LAYOUT)
    for file in Path(folder.path).rglob("*.warc.gz"):
        if rows[12][2].encode() not in gzip.decompress(file.read_bytes()):
            file.write_bytes(bytes(file.stat().st_size))

    lookup_urls = [
        ("https://www.SITE3.example/12",),
        ("http://site3.example/1",),
        ("http://zz.zz",),
    ]
    result = read_archive(spark.createDataFrame(lookup_urls, "url string"), folder)
    assert to_multiset(result.select("page_id", "url")) == to_multiset([rows[12][:2]])
    with pytest.raises(Exception, match="decompressing"):
        read_archive(make_pages(spark, rows), folder).collect()


def test_read_sites_includes_subdomains_and_ports_but_excludes_similar_hosts(
    spark, folder
):
    site_hosts = [
        "shop.example",
        "www.Shop.example",
        "a.b.shop.example",
        "shop.example:8080",
    ]
    other_hosts = [
        "shops.example",
        "shop-a.example",
        "myshop.example",
        "shop.example.org",
        "example",
    ]
    urls = [
        f"https://{host}/{n}" for n in range(20) for host in site_hosts + other_hosts
    ] + [None]
    rows = [(n, url, random_text(n % 50, 30)) for n, url in enumerate(urls)]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_archive(make_pages(spark, rows), folder, layout=SMALL_ARCHIVE_LAYOUT)

    lookup_hosts = [
        "SHOP.example",
        "shop.example",
        "b.shop.example",
        "none.example",
        "",
        None,
    ]
    hosts_df = with_conflicting_columns(
        spark.createDataFrame([(host,) for host in lookup_hosts], "host string")
    )
    result = read_sites(hosts_df, folder).selectExpr(
        "page_id", "url", "string(payload)"
    )
    assert to_multiset(result) == to_multiset(
        row for row in rows[:-1] if row[1].split("/")[2] in site_hosts
    )
    assert read_sites(hosts_df.limit(0), folder).isEmpty()


def test_task_retry_during_write_does_not_lose_or_duplicate_records(
    spark, folder, tmp_path, monkeypatch
):
    page_record = warc.page_record

    def crash_on_first_attempt(page, *args):
        if page["page_id"] == 150 and TaskContext.get().attemptNumber() == 0:
            (tmp_path / "lost").touch()
            os._exit(1)
        return page_record(page, *args)

    monkeypatch.setattr(warc, "page_record", crash_on_first_attempt)
    pages_df = make_pages(
        spark, [(n, f"http://a.example/{n}", random_text(n, 99)) for n in range(200)]
    )
    write_archive(pages_df, folder, layout=SMALL_ARCHIVE_LAYOUT)
    assert (tmp_path / "lost").exists()
    result = read_archive(pages_df, folder).selectExpr("page_id", "string(payload)")
    assert to_multiset(result) == to_multiset(pages_df.select("page_id", "html"))


def test_empty_table(spark, folder):
    write_archive(make_pages(spark, []), folder)
    assert read_archive(
        make_pages(spark, [(1, "http://a.example", None)]), folder
    ).isEmpty()
