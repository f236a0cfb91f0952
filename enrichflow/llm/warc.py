"""Web archives: write pages as indexed WARC files, and read them back by URL or by site."""

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrichflow.llm.capture_index import (
    has_index,
    lookup_captures,
    get_host_key_ranges,
    url_key,
    write_index,
)
from enrichflow.llm.shared_files import MemberReader, MemberWriter
from enrichflow.llm.steps import run_step, repartition_if_small
from enrichflow.llm.texts import map_rows
from enrichflow.llm.warc_records import build_warcinfo_record, page_record, parse_record
from enrichflow.session import get_task_slots
from enrichflow.sources.folders import Folder

_LOCATION_TYPE = "struct<file: string, offset: bigint, length: bigint>"
_CAPTURE_SCHEMA = f"record {_LOCATION_TYPE}, response {_LOCATION_TYPE}"

# Records in the same byte range of a file are read by one task, in offset order.
_READ_RANGE_BYTES = 1 << 18
_RECORDS_PER_TASK = 20_000


@dataclass(frozen=True)
class ArchiveLayout:
    """Deduplication and file size settings for an archive.

    Identical payloads of at least ``min_revisit_bytes`` are stored once. A WARC file is rolled over
    when it reaches ``file_bytes``, and each index block holds ``block_lines`` lines.
    """

    min_revisit_bytes: int = 100
    file_bytes: int = 1_000_000_000
    block_lines: int = 256


def write_archive(
    pages: DataFrame,
    folder: Folder,
    captured_at: datetime | None = None,
    layout: ArchiveLayout = ArchiveLayout(),
) -> None:
    """Write a WARC record for each row of ``page_id``, ``url`` and ``html``, then index the records.

    Among pages with the same payload, the one with the smallest ID is written as a response and the
    rest as revisits. Null HTML becomes an empty payload, and a null or empty URL is recorded as
    ``about:blank``. A page without an ID is always a response, and duplicate rows each get a record.

    Writing the index commits the archive. An interrupted job can be rerun in the same folder, and
    a completed archive is never overwritten.
    """
    if has_index(folder / "index"):
        raise FileExistsError(f"{folder} already holds an archive")
    payload = F.coalesce("html", F.lit("")).cast("binary")
    hashed_pages = repartition_if_small(pages).select(
        F.col("page_id").cast("bigint"),
        "url",
        payload.alias("payload"),
        F.sha2(payload, 256).alias("digest"),
    )
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    records = _write_records(
        _with_originals(hashed_pages, layout), folder / "records", date, layout
    )
    written_records = run_step(records, "records").rows

    # Like a CDX line, a revisit's index entry also stores the location of its response.
    revisit_digests = written_records.filter("is_revisit").select("digest").distinct()
    responses = (
        written_records.filter("NOT is_revisit AND page_id IS NOT NULL")
        .join(revisit_digests, "digest", "left_semi")
        .groupBy("digest")
        .agg(F.min("record").alias("response"), F.lit(True).alias("is_revisit"))
    )
    captures = written_records.join(
        run_step(responses, "responses").rows, ["digest", "is_revisit"], "left"
    )
    capture = F.struct("url", "digest", "record", "response").alias("capture")
    index_entries = captures.select(url_key(F.col("url")).alias("key"), capture)
    write_index(index_entries, folder / "index", layout.block_lines)


def read_archive(urls: DataFrame, folder: Folder) -> DataFrame:
    """Read each record whose ``url_key`` matches an input ``url`` once, ignoring unmatched URLs.

    Returns ``page_id``, ``url``, ``record_type``, ``refers_to`` and ``payload``. For a revisit, the
    last two are the page ID and payload of its response. All values come from the WARC files, and
    a payload that does not match its record's digest fails the job.
    """
    keys = urls.select(url_key(F.col("url")).alias("low"))
    return _read_ranges(keys.withColumn("high", F.col("low")), folder)


def read_sites(hosts: DataFrame, folder: Folder) -> DataFrame:
    """Read all records for each ``host`` and its subdomains, on any port, like ``read_archive``.

    Each record is returned once, even for duplicate or nested hosts. Null or empty hosts are ignored.
    """
    valid_hosts = hosts.filter(F.col("host") != "")
    return _read_ranges(
        valid_hosts.select(F.inline(get_host_key_ranges(F.col("host")))), folder
    )


def _read_ranges(key_ranges: DataFrame, folder: Folder) -> DataFrame:
    uri = (folder / "records").uri
    lookup_result = run_step(
        lookup_captures(key_ranges, folder / "index", _CAPTURE_SCHEMA).select(
            "capture.*"
        ),
        "captures",
    )

    def read_partition(captures: Iterable[dict]) -> Iterator[dict]:
        with MemberReader(uri) as reader:
            for capture in captures:
                record = response = parse_record(reader.read(**capture["record"]))
                if capture["response"]:
                    response = parse_record(reader.read(**capture["response"]))
                digest = hashlib.sha256(response.payload).hexdigest()
                if record.fields["WARC-Payload-Digest"] != f"sha256:{digest}":
                    raise ValueError(
                        f"The payload of {capture['record']} is not the recorded one"
                    )
                yield {
                    "page_id": record.page_id,
                    "url": record.fields["WARC-Target-URI"],
                    "record_type": record.fields["WARC-Type"],
                    "refers_to": None if response is record else response.page_id,
                    "payload": response.payload,
                }

    # Locations are tiny compared with the records they point to, so size partitions by row count.
    num_partitions = max(
        get_task_slots(folder.spark), lookup_result.size // _RECORDS_PER_TASK
    )
    offset_bucket = F.floor(F.col("record.offset") / _READ_RANGE_BYTES)
    sorted_captures = lookup_result.rows.repartition(
        num_partitions, "record.file", offset_bucket
    ).sortWithinPartitions("record")
    schema = "page_id bigint, url string, record_type string, refers_to bigint, payload binary"
    return map_rows(
        sorted_captures, read_partition, schema, weigh=lambda page: len(page["payload"])
    )


def _with_originals(pages: DataFrame, layout: ArchiveLayout) -> DataFrame:
    """Add an ``original`` column with the ID and URL of the page that each revisit duplicates."""
    originals = (
        pages.filter(
            F.isnotnull("page_id") & (F.length("payload") >= layout.min_revisit_bytes)
        )
        .groupBy("digest")
        .agg(
            F.min(F.struct("page_id", "url")).alias("original"),
            F.max("page_id").alias("last_id"),
        )
        .filter(F.col("original.page_id") < F.col("last_id"))
    )
    joined = pages.join(
        run_step(originals.drop("last_id"), "originals").rows, "digest", "left"
    )
    is_revisit = F.col("original.page_id") < F.col("page_id")
    return joined.withColumn("original", F.when(is_revisit, F.col("original")))


def _write_records(
    pages: DataFrame, folder: Folder, date: str, layout: ArchiveLayout
) -> DataFrame:
    """Write the WARC files as a side effect, and return the location of each page's ``record``."""
    folder.make()
    uri = folder.uri

    def write_partition(rows: Iterator[dict]) -> Iterator[dict]:
        for first_row in rows:
            with MemberWriter(uri, ".warc.gz") as writer:
                writer.add(build_warcinfo_record(writer.name, date))
                for page in chain([first_row], rows):
                    location = writer.add(
                        page_record(page, f"{writer.name}/{writer.size}", date)
                    )
                    metadata = {
                        name: page[name] for name in ("page_id", "url", "digest")
                    }
                    yield {
                        **metadata,
                        "is_revisit": bool(page["original"]),
                        "record": location,
                    }
                    if writer.size >= layout.file_bytes:
                        break

    schema = f"page_id bigint, url string, digest string, is_revisit boolean, record {_LOCATION_TYPE}"
    return map_rows(pages, write_partition, schema)
