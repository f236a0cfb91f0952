"""A two-level index from URLs to their captures in a web archive.

Index lines have the form ``key json`` and are sorted by a key that starts with the reversed host,
so a site's pages are contiguous. Each task writes one key range as a shard of compressed blocks,
followed by a sparse block index with the first and last key of each block. A lookup binary-searches
the shard list, then the block index, then the blocks in its key range, and reads nothing else.
"""

import json
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from itertools import batched, chain, groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from enrichflow.llm.shared_files import MemberReader, MemberWriter
from enrichflow.llm.texts import map_rows
from enrichflow.sources.folders import Folder, stage

# Skips an optional scheme and user; captures host (1), port (2) and the rest up to the fragment (3).
_URL_PATTERN = (
    r"(?s)^(?:[A-Za-z][A-Za-z0-9+.-]*://)?(?:[^/?#@]*@)?([^/?#:]*)([^/?#]*)([^#]*)"
)
_LOCATION_SCHEMA = "file string, offset bigint, length bigint"

_get_location = itemgetter("file", "offset", "length")


def url_key(url: Column) -> Column:
    """Convert a URL to its index key, treating null as an empty URL.

    For example, ``https://www.Example.org/a?b#c`` becomes ``org,example)/a?b``.
    """
    host, port, path = (
        F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PATTERN, n) for n in (1, 2, 3)
    )
    labels = F.reverse(F.split(F.regexp_replace(F.lower(host), r"^www\.", ""), r"\."))
    key = F.concat(
        F.array_join(labels, ","),
        F.regexp_replace(port, "^:(80|443)$", ""),
        F.lit(")/"),
        F.regexp_replace(path, "^/", ""),
    )
    return F.regexp_replace(key, r"[\x00-\x20]", "%20")


def get_host_key_ranges(host: Column) -> Column:
    """Return the key ranges (``low`` to ``high``) covering a host, its subdomains and its ports."""
    reversed_host = F.regexp_extract(url_key(host), "^[^:)]*", 0)

    def build_prefix_range(delimiter: str) -> Column:
        low, high = (
            F.concat(reversed_host, F.lit(suffix))
            for suffix in (delimiter, chr(ord(delimiter) + 1))
        )
        return F.struct(low.alias("low"), high.alias("high"))

    return F.array(*map(build_prefix_range, "),:"))


def write_index(captures: DataFrame, folder: Folder, lines_per_block: int) -> None:
    """Write an index of rows with a ``key`` and a ``capture`` struct.

    A key with many captures spans multiple blocks.
    """
    folder.make()
    uri = folder.uri

    def write_shard(rows: Iterator[dict]) -> Iterator[dict]:
        if (first_row := next(rows, None)) is None:
            return
        with MemberWriter(uri, ".cdxj.gz") as writer:
            block_index = []
            for block in batched(chain([first_row], rows), lines_per_block):
                text = "".join(f"{row['key']} {row['json']}\n" for row in block)
                location = writer.add(text.encode())
                block_index.append(
                    {"first": block[0]["key"], "last": block[-1]["key"], **location}
                )
            location = writer.add(json.dumps(block_index).encode())
        yield {
            "first": block_index[0]["first"],
            "last": block_index[-1]["last"],
            **location,
        }

    lines_df = captures.select("key", F.to_json("capture").alias("json"))
    sorted_df = lines_df.repartitionByRange("key", "json").sortWithinPartitions(
        "key", "json"
    )
    stage(
        map_rows(
            sorted_df, write_shard, f"first string, last string, {_LOCATION_SCHEMA}"
        ),
        folder / "shards",
    )


def has_index(folder: Folder) -> bool:
    """Return whether ``write_index`` has completed in this folder."""
    return (folder / "shards").is_complete()


def lookup_captures(
    key_ranges: DataFrame, folder: Folder, capture_schema: str
) -> DataFrame:
    """Return the ``key`` and ``capture`` of every index line in a ``low`` to ``high`` key range.

    Each line is returned once, even if ranges overlap.
    """
    uri = folder.uri
    # Small enough to collect: one row per task that wrote the index.
    shards = sorted(
        (
            row.asDict()
            for row in folder.spark.read.parquet(f"{folder}/shards").collect()
        ),
        key=itemgetter("first", "last"),
    )

    def find_blocks(rows: Iterable[dict]) -> Iterator[dict]:
        cached_shard, block_index = None, []
        with MemberReader(uri) as reader:
            for row in rows:
                for shard in _find_overlapping_parts(shards, **row):
                    if shard is not cached_shard:
                        cached_shard, block_index = shard, json.loads(
                            reader.read(*_get_location(shard))
                        )
                    yield from (
                        {**block, **row}
                        for block in _find_overlapping_parts(block_index, **row)
                    )

    def find_lines(rows: Iterable[dict]) -> Iterator[dict]:
        with MemberReader(uri) as reader:
            for location, block_ranges in groupby(rows, _get_location):
                lines = reader.read(*location).decode().split("\n")[:-1]
                line_indices = {
                    i
                    for row in block_ranges
                    for i in _find_lines_in_range(lines, row["low"], row["high"])
                }
                for line_idx in sorted(line_indices):
                    key, _, capture = lines[line_idx].partition(" ")
                    yield {"key": key, "json": capture}

    # Sort the key ranges so that each task loads only a few block indexes, each at most once.
    ranges_df = key_ranges.select("low", "high").distinct()
    ranges_df = ranges_df.repartitionByRange("low").sortWithinPartitions("low")
    blocks_df = map_rows(
        ranges_df, find_blocks, f"low string, high string, {_LOCATION_SCHEMA}"
    )
    sorted_blocks_df = blocks_df.repartition("file", "offset").sortWithinPartitions(
        "file", "offset"
    )
    matches_df = map_rows(sorted_blocks_df, find_lines, "key string, json string")
    return matches_df.select(
        "key", F.from_json("json", capture_schema).alias("capture")
    )


def _find_overlapping_parts(parts: list[dict], low: str, high: str) -> list[dict]:
    """Return the shards or blocks that overlap the key range. ``parts`` must be sorted."""
    start = bisect_left(parts, low, key=itemgetter("last"))
    return parts[start : bisect_right(parts, high, key=itemgetter("first"))]


def _find_lines_in_range(lines: list[str], low: str, high: str) -> range:
    """Return the indices of the lines in the key range.

    Each key is terminated by a space, so it sorts before any longer key with the same prefix.
    """
    return range(bisect_left(lines, f"{low} "), bisect_left(lines, f"{high}!"))
