"""Detect credentials in text with regex patterns and randomness tests, using only built-in functions.

Texts are scanned in place. Only offsets are staged, so no scratch table contains a secret.
"""

from codecs import BOM_UTF32_BE

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from enrichflow.functions.evaluation import evaluate_once, let
from enrichflow.llm.randomness import judge_token
from enrichflow.llm.steps import (
    pack_columns,
    run_step,
    repartition_if_small,
    unpack_with_new_text,
)

# Tie-break order for spans with the same start offset.
SECRET_KINDS = ("assign", "access", "hex", "random")

ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED_LENGTH = 12
ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{14,}"
HEX_PATTERN = "[0-9a-f]{16,}"
TOKEN_PATTERN = "(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}"

_MATCHES_SCHEMA = "array<struct<start: int, end: int, text: string>>"
_SUMS_PER_BLOCK = 128

# Texts are sliced as UTF-32, whose fixed width locates a character by offset without a scan.
_CHAR_BYTES = 4


def find_secrets(docs: DataFrame, false_discovery_rate: float = 0.05) -> DataFrame:
    """Return ``doc_id`` and ``spans`` (structs of ``kind``, ``start`` and ``end``) per input row.

    Spans are sorted, with end-exclusive code point offsets. Spans of different kinds may overlap:

    - ``assign``: a name such as password or token, with an assigned value of 12 or more characters;
    - ``access``: an access key id; ``hex``: 16 or more lowercase hex digits;
    - ``random``: a token of 20 or more characters that the randomness tests flag.

    Tokens are grouped across the corpus by encoding and approximate length. Within each group, the
    Benjamini-Hochberg procedure keeps the expected fraction of readable tokens among the findings
    below ``false_discovery_rate``. A null or empty text has no spans. Ids are only passed through,
    so they may be null or duplicated.
    """
    text = F.coalesce("text", F.lit(""))
    scanned = repartition_if_small(docs.select("doc_id", "text")).select(
        "doc_id",
        _find_pattern_spans(text).alias("shaped"),
        _extract_scored_tokens(text).alias("tokens"),
    )
    scanned = run_step(scanned, "secrets").rows
    thresholds = _compute_evidence_thresholds(
        scanned.select(F.inline("tokens")), false_discovery_rate
    )
    return scanned.select(
        "doc_id",
        _combine_spans(F.col("shaped"), F.col("tokens"), thresholds).alias("spans"),
    )


def mask_secrets(
    docs: DataFrame, false_discovery_rate: float = 0.05, mask: str = "[SECRET]"
) -> DataFrame:
    """Replace the spans found by ``find_secrets`` with ``mask``, keeping all rows and columns.

    Overlapping or adjacent spans get a single mask. Null and empty texts are unchanged, and
    identical texts get identical results. To avoid a join, the texts are scanned twice: once to
    compute the thresholds and once to apply the masks.
    """
    packed = repartition_if_small(docs).select(pack_columns(docs.columns))
    text = F.coalesce("row.text", F.lit(""))
    thresholds = _compute_evidence_thresholds(
        packed.select(F.inline(_extract_scored_tokens(text))), false_discovery_rate
    )

    def apply_mask(spans: Column) -> Column:
        masked_text = F.array_join(_split_around_spans(text, spans), mask)
        return F.when(F.size(spans) > 0, masked_text).otherwise(F.col("row.text"))

    spans = _combine_spans(
        _find_pattern_spans(text), _extract_scored_tokens(text), thresholds
    )
    return unpack_with_new_text(
        packed.select("row", evaluate_once(let(spans, apply_mask)).alias("text"))
    )


def _find_pattern_spans(text: Column) -> Column:
    """Return the spans that regex patterns alone identify as secrets."""
    assignments = F.filter(
        _find_matches(text, ASSIGNMENT_PATTERN),
        lambda match: F.length(F.regexp_extract(match["text"], ASSIGNMENT_PATTERN, 2))
        >= MIN_ASSIGNED_LENGTH,
    )
    return F.concat(
        _matches_to_spans(assignments, "assign"),
        _matches_to_spans(_find_matches(text, ACCESS_KEY_PATTERN), "access"),
        _matches_to_spans(_find_matches(text, HEX_PATTERN), "hex"),
    )


def _extract_scored_tokens(text: Column) -> Column:
    return F.transform(_find_matches(text, TOKEN_PATTERN), _score_token)


def _combine_spans(pattern_spans: Column, tokens: Column, thresholds: Column) -> Column:
    """Merge the pattern spans and the tokens that meet their group's threshold, sorted by start."""
    flagged_tokens = F.filter(
        tokens, lambda token: token["evidence"] >= thresholds[token["group"]]
    )
    return F.transform(
        F.sort_array(
            F.concat(pattern_spans, _matches_to_spans(flagged_tokens, "random"))
        ),
        lambda span: F.struct(
            *(span[name].alias(name) for name in ("kind", "start", "end"))
        ),
    )


def _split_around_spans(text: Column, spans: Column) -> Column:
    """Return the text segments around the spans, with null between overlapping or adjacent spans.

    Starts and ends are sorted independently, so no span covers a gap from an end to the next start.
    """
    ends = F.array_prepend(F.sort_array(spans["end"]), -1)
    starts = F.array_append(F.sort_array(spans["start"]), F.length(text) + 1)

    def extract_segments(utf32_bytes: Column) -> Column:
        def extract_segment(prev_end: Column, next_start: Column) -> Column:
            offset = F.greatest(prev_end, F.lit(0))
            segment = F.substring(
                utf32_bytes,
                _CHAR_BYTES * offset + 1,
                _CHAR_BYTES * (next_start - offset),
            )
            # Decoding strips one leading byte order mark, so prepend one to preserve the text's own.
            return F.when(
                prev_end < next_start,
                F.decode(F.concat(F.lit(BOM_UTF32_BE), segment), "UTF-32"),
            )

        return F.zip_with(ends, starts, extract_segment)

    return let(F.encode(text, "UTF-32"), extract_segments)


def _score_token(match: Column) -> Column:
    """Return a token's offsets, ``evidence`` and ``group``, with two length buckets per doubling."""
    length_bucket = F.floor(2 * F.log2(match["end"] - match["start"]))
    return let(
        judge_token(match["text"]),
        lambda result: F.struct(
            match["start"].alias("start"),
            match["end"].alias("end"),
            F.concat_ws("/", result["encoding"], length_bucket).alias("group"),
            result["evidence"].alias("evidence"),
        ),
    )


def _compute_evidence_thresholds(
    tokens: DataFrame, false_discovery_rate: float
) -> Column:
    """Map each group that has significant tokens to its minimum significant evidence score.

    Thresholds are computed from a histogram of all tokens. Encodings, length buckets and scores all
    have low cardinality, which bounds the window partitions and the map regardless of corpus size.
    """
    group_window = Window.partitionBy("group")
    rank_fraction = F.sum("count").over(
        group_window.orderBy(F.desc("evidence"))
    ) / F.sum("count").over(group_window)
    thresholds = (
        tokens.groupBy("group", "evidence")
        .count()
        .withColumn("allowed", false_discovery_rate * rank_fraction)
        .filter(
            (F.pow(10, -F.col("evidence") / 10) <= F.col("allowed"))
            & (F.col("evidence") > 0)
        )
        .groupBy("group")
        .agg(F.min("evidence"))
    )
    entries = [F.lit(value) for row in thresholds.collect() for value in row]
    return F.create_map(*entries).cast("map<string, int>")


def _matches_to_spans(matches: Column, kind: str) -> Column:
    return F.transform(
        matches,
        lambda match: F.struct(
            match["start"].alias("start"),
            F.lit(SECRET_KINDS.index(kind)).alias("rank"),
            match["end"].alias("end"),
            F.lit(kind).alias("kind"),
        ),
    )


def _find_matches(text: Column, pattern: str) -> Column:
    """Return all regex matches, with offsets computed from cumulative match and gap lengths."""

    def add_offsets(match_texts: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(match_texts))
        ends = _cumulative_sums(
            F.zip_with(gaps, match_texts, lambda a, b: F.length(a) + F.length(b))
        )
        matches = F.zip_with(
            match_texts,
            ends,
            lambda match, end: F.struct(end - F.length(match), end, match),
        )
        return F.when(F.size(match_texts) > 0, matches.cast(_MATCHES_SCHEMA)).otherwise(
            F.array().cast(_MATCHES_SCHEMA)
        )

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), add_offsets)


def _cumulative_sums(values: Column) -> Column:
    """Compute prefix sums of a non-empty array, in blocks as each append copies the accumulator."""

    def prefix_sums(initial: Column, addends: Column) -> Column:
        return F.aggregate(
            addends,
            F.array(initial),
            lambda acc, x: F.array_append(acc, F.element_at(acc, -1) + x),
        )

    def compute_block_sums(array: Column) -> Column:
        block_starts = F.sequence(F.lit(1), F.size(array), F.lit(_SUMS_PER_BLOCK))
        return F.transform(
            block_starts,
            lambda start: prefix_sums(F.lit(0), F.slice(array, start, _SUMS_PER_BLOCK)),
        )

    def add_block_offsets(blocks: Column) -> Column:
        totals = F.transform(blocks, lambda sums: F.element_at(sums, -1))
        offsets = F.slice(prefix_sums(F.lit(0), totals), 1, F.size(blocks))
        return F.zip_with(
            blocks,
            offsets,
            lambda sums, offset: F.transform(
                F.slice(sums, 2, _SUMS_PER_BLOCK), lambda x: x + offset
            ),
        )

    return F.flatten(let(let(values, compute_block_sums), add_block_offsets))
