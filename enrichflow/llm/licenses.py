"""Detect license notices and SPDX tags with a single Aho-Corasick pass over each batch of texts."""

import re
from collections import defaultdict
from collections.abc import Mapping, Sequence

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrichflow.llm.license_expressions import (
    LICENSE_FAMILIES,
    RestrictionLevel,
    evaluate_expression,
)
from enrichflow.llm.steps import repartition_if_small
from enrichflow.llm.texts import (
    ALPHANUMERIC_TABLE,
    Columns,
    TextBatch,
    WordBatch,
    map_texts,
)

# Maps the most common license names to their families.
COMMON_LICENSE_NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# The common names plus other names and spellings, license URLs, and the opening words of notices.
NOTICE_PHRASES = {
    **COMMON_LICENSE_NAMES,
    "gnu lesser general public license": "lgpl",
    "gnu library general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "gnu free documentation license": "gfdl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "isc license": "isc",
    "permission is hereby granted free of charge": "mit",
    "creative commons attribution": "cc-by",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution share alike": "cc-by-sa",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution non commercial": "cc-by-nc",
    "creative commons attribution noderivatives": "cc-by-nd",
    "creative commons attribution noderivs": "cc-by-nd",
    "creative commons attribution no derivatives": "cc-by-nd",
    "creative commons attribution no derivative works": "cc-by-nd",
    "creativecommons org licenses by": "cc-by",
    "creativecommons org licenses by sa": "cc-by-sa",
    "creativecommons org licenses by nc": "cc-by-nc",
    "creativecommons org licenses by nd": "cc-by-nd",
    "creativecommons org publicdomain zero": "cc0",
    "cc by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc0 1 0": "cc0",
    "free and unencumbered software": "unlicense",
    "all rights reserved": "proprietary",
}

SPDX_TAG = "spdx license identifier"

# Confidence scores: a well-formed tag declares a license, while a phrase may only mention one.
TAG_SCORE = 1.0
NOTICE_SCORE = 0.7
BROKEN_TAG_SCORE = 0.3

_TAG_SEPARATOR_PATTERN = re.compile(rb"[ \t]*:")
_FINDINGS_SCHEMA = (
    "n_words bigint, notices array<struct<word: bigint, phrase: string, label: string>>, "
    "labels array<string>, terms int, score double"
)


def scan_licenses(
    docs: DataFrame, notices: Mapping[str, str] = NOTICE_PHRASES
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and the detected licenses for each input row.

    Words are runs of letters and digits, so matching ignores case and punctuation. The ``notices``
    column lists every phrase match, including overlapping ones, by its zero-based first ``word``.
    ``labels`` holds the sorted license families of all phrases and tags. ``terms`` is the name of
    the strictest ``RestrictionLevel`` among the well-formed tags, falling back to the phrases.
    ``score`` is the confidence in that result.

    A text with no matches, including a null or empty one, has null ``terms`` and a score of 0.
    Document ids are passed through unchanged, so null and duplicate ids are allowed.
    """
    level_names = F.array(*(F.lit(level.name.lower()) for level in RestrictionLevel))
    findings_df = _scan_documents(docs, notices, ["doc_id"]).withColumn(
        "terms", F.get(level_names, "terms")
    )
    return findings_df.select("row.doc_id", *findings_df.columns[1:])


def drop_restricted(
    docs: DataFrame,
    max_level: RestrictionLevel = RestrictionLevel.PERMISSIVE,
    notices: Mapping[str, str] = NOTICE_PHRASES,
) -> DataFrame:
    """Drop rows whose detected license is stricter than ``max_level``, preserving all columns.

    A phrase whose label is not a known family gets the strictest level. Rows with no detected
    license, including null and empty texts, are kept.
    """
    findings_df = _scan_documents(docs, notices, docs.columns)
    return findings_df.filter(
        F.col("terms").isNull() | (F.col("terms") <= int(max_level))
    ).select("row.*")


def _scan_documents(
    docs: DataFrame, notices: Mapping[str, str], passthrough_cols: Sequence[str]
) -> DataFrame:
    phrase_labels = dict(notices)
    automaton = ahocorasick.Automaton()
    for phrase in (*phrase_labels, SPDX_TAG):
        # Pad with spaces to match whole words only. Latin-1 keeps character and byte offsets equal.
        words = phrase.encode().translate(ALPHANUMERIC_TABLE).split()
        key = b" ".join([b"", *words, b""]).decode("latin-1")
        if not words or not automaton.add_word(key, (phrase, len(words))):
            raise ValueError(
                f"The phrase {phrase!r} has no words, or those of another phrase"
            )
    automaton.make_automaton()

    def scan_batch(texts: TextBatch) -> Columns:
        words = WordBatch(texts, ALPHANUMERIC_TABLE)
        matches_by_text = _find_phrase_matches(automaton, words)
        findings = [
            _build_findings(texts, words, i, matches_by_text[i], phrase_labels)
            for i in range(len(texts))
        ]
        columns = zip(("notices", "labels", "terms", "score"), zip(*findings))
        return {"n_words": words.counts, **dict(columns)}

    return map_texts(
        repartition_if_small(docs), scan_batch, _FINDINGS_SCHEMA, passthrough_cols
    )


def _find_phrase_matches(
    automaton: ahocorasick.Automaton, words: WordBatch
) -> dict[int, list[tuple]]:
    """Return (first word, last word, phrase) for every match within a text, keyed by text index."""
    data, offsets = words.joined
    matches_by_text = defaultdict(list)
    for end, (phrase, word_count) in automaton.iter(" " + data.decode("latin-1")):
        last_word = int(np.searchsorted(offsets, end)) - 1
        text_idx = int(np.searchsorted(words.firsts, last_word, "right")) - 1
        if last_word - word_count + 1 >= words.firsts[text_idx]:
            matches_by_text[text_idx].append(
                (last_word - word_count + 1, last_word, phrase)
            )
    return matches_by_text


def _build_findings(
    texts: TextBatch,
    words: WordBatch,
    text_idx: int,
    matches: list[tuple],
    phrase_labels: Mapping[str, str],
) -> tuple:
    """Return the notices, labels, restriction level and confidence score for one text."""
    notices, tags = [], []
    for first_word, last_word, phrase in sorted(matches):
        if phrase != SPDX_TAG:
            notices.append(
                (
                    first_word - int(words.firsts[text_idx]),
                    phrase,
                    phrase_labels[phrase],
                )
            )
        elif separator := _TAG_SEPARATOR_PATTERN.match(
            texts.data, words.ends[last_word]
        ):
            tags.append(evaluate_expression(texts.data, separator.end()))

    valid_tags = [tag for tag in tags if tag]
    notice_families = {label for _, _, label in notices}
    families = sorted(notice_families.union(*(tag.families for tag in valid_tags)))
    if valid_tags:
        return notices, families, int(max(tag.terms for tag in valid_tags)), TAG_SCORE
    if notice_families:
        # Many open licenses start with "all rights reserved", so count it only if nothing else matched.
        effective_families = notice_families - {"proprietary"} or notice_families
        level = max(
            LICENSE_FAMILIES.get(family, RestrictionLevel.UNKNOWN)
            for family in effective_families
        )
        return notices, families, int(level), NOTICE_SCORE
    return notices, families, None, BROKEN_TAG_SCORE if tags else 0.0
