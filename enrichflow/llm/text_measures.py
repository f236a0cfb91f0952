"""Text metrics and n-gram features, computed in batches for quality scoring."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from enrichflow.llm.texts import Columns, TextBatch, WordBatch, hash_windows

SYMBOLS = b"#*$%&|<>"
REPEAT_WORDS = 3

WORD_NGRAM_SIZES = (1, 2)
CHAR_NGRAM_SIZES = (1, 3)

# Each n-gram type is hashed into its own range of 2 ** _BUCKET_BITS features.
_BUCKET_BITS = 15
NUM_FEATURES = (len(WORD_NGRAM_SIZES) + len(CHAR_NGRAM_SIZES)) << _BUCKET_BITS

# Whitespace and UTF-8 continuation bytes.
_UNCOUNTED_BYTES = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))

METRICS_SCHEMA = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint"


class SparseRows(NamedTuple):
    """A sparse matrix in COO format: the non-zero ``values`` with their ``rows`` and ``columns``."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray


def compute_text_metrics(texts: TextBatch, words: WordBatch) -> Columns:
    """Compute the ``METRICS_SCHEMA`` columns for a batch of texts."""
    return {
        "n_words": words.counts,
        "word_chars": [
            len(text.translate(None, _UNCOUNTED_BYTES)) for text in texts.each
        ],
        "n_symbols": [
            len(text) - len(text.translate(None, SYMBOLS)) for text in texts.each
        ],
        "n_dup_lines": [_count_duplicate_lines(text) for text in texts.each],
        "n_repeat_words": _count_repeated_words(words),
    }


def extract_ngram_features(texts: TextBatch, words: WordBatch) -> list[SparseRows]:
    """Return, for each n-gram type, the square roots of each text's relative bucket frequencies.

    This gives each type unit L2 norm in every text and keeps any single n-gram from dominating.
    """
    decoded = [text.decode(errors="replace") for text in texts.each]
    code_points = np.frombuffer("".join(decoded).encode("utf-32-le"), np.uint32)
    lengths = np.array([len(text) for text in decoded])
    ngram_specs = [
        (words.hashes.astype(np.uint32), words.counts, ngram_size)
        for ngram_size in WORD_NGRAM_SIZES
    ]
    ngram_specs += [
        (code_points, lengths, ngram_size) for ngram_size in CHAR_NGRAM_SIZES
    ]
    return [
        _compute_bucket_frequencies(*spec, index << _BUCKET_BITS)
        for index, spec in enumerate(ngram_specs)
    ]


def _compute_bucket_frequencies(
    tokens: np.ndarray, lengths: np.ndarray, ngram_size: int, feature_offset: int
) -> SparseRows:
    keys = hash_windows(tokens, ngram_size) >> np.uint32(32 - _BUCKET_BITS)
    keys |= np.repeat(np.arange(len(lengths), dtype=np.uint32) << _BUCKET_BITS, lengths)
    # N-grams that cross a text boundary get a sentinel key, so they sort last and are dropped.
    for offset_from_end in range(1, ngram_size):
        keys[np.cumsum(lengths)[lengths >= offset_from_end] - offset_from_end] = (
            np.iinfo(np.uint32).max
        )
    ngram_counts = np.maximum(lengths - ngram_size + 1, 0)
    keys.sort()
    keys = keys[: ngram_counts.sum()]

    is_boundary = np.ones(len(keys) + 1, bool)
    is_boundary[1:-1] = keys[1:] != keys[:-1]
    boundaries = np.flatnonzero(is_boundary)
    unique_keys = keys[boundaries[:-1]].astype(np.int64)
    rows = unique_keys >> _BUCKET_BITS
    buckets = unique_keys & ((1 << _BUCKET_BITS) - 1)
    return SparseRows(
        rows,
        buckets + feature_offset,
        np.sqrt(np.diff(boundaries) / ngram_counts[rows]),
    )


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: WordBatch) -> np.ndarray:
    """Count the words in each text that belong to a repeated n-gram of ``REPEAT_WORDS`` words."""
    starts = words.window_starts(REPEAT_WORDS)
    word_ids = words.coded.indices.to_numpy()
    # Extend the n-grams one word at a time, dropping those that have become unique.
    ngram_ids = words.owners[starts]
    for offset in range(REPEAT_WORDS):
        extended_keys = (
            ngram_ids.astype(np.int64) * len(words) + word_ids[starts + offset]
        )
        ngram_ids = pc.dictionary_encode(pa.array(extended_keys)).indices.to_numpy()
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
    is_covered = np.zeros(len(words), bool)
    is_covered[starts[:, None] + np.arange(REPEAT_WORDS)] = True
    return np.bincount(words.owners[is_covered], minlength=len(words.counts))
