"""Utilities for processing batches of texts as NumPy arrays inside Spark tasks."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import cached_property
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from enrichflow.llm.steps import pack_columns

# Tasks process chunks of about this size, which bounds memory use and fits the CPU caches.
# A longer text is never split, so its chunk can exceed the limit.
CHUNK_BYTES = 1 << 19
CHUNK_ROWS = 4096

_SPACE = ord(" ")

# Two tokenization schemes, as ``bytes.translate`` tables that map separators to spaces.
# Split on ASCII whitespace:
WHITESPACE_TABLE = bytes(
    _SPACE if bytes([byte]).isspace() else byte for byte in range(256)
)
# Keep runs of ASCII letters, digits and non-ASCII characters, lowercasing A-Z:
ALPHANUMERIC_TABLE = bytes(
    byte if byte > 127 or bytes([byte]).isalnum() else _SPACE for byte in range(256)
).lower()

Columns = Mapping[str, object]


class TextBatch:
    """A batch of texts stored as newline-terminated UTF-8 ``data``. Nulls are treated as empty."""

    def __init__(self, texts: pa.Array) -> None:
        self.each: list[bytes] = [
            text or b"" for text in texts.cast(pa.large_binary()).to_pylist()
        ]
        self.data = b"\n".join([*self.each, b""])
        self.offsets = lengths_to_offsets([len(text) + 1 for text in self.each])

    def __len__(self) -> int:
        return len(self.each)


class WordBatch:
    """The words in a batch of texts, indexed across the whole batch.

    Word i spans ``starts[i]:ends[i]`` of the batch's data. Text t contains the words with indices
    ``firsts[t]:firsts[t + 1]``.
    """

    def __init__(self, texts: TextBatch, translation_table: bytes) -> None:
        self._data = np.frombuffer(texts.data.translate(translation_table), np.uint8)
        self._in_word = np.concatenate([[False], self._data != _SPACE])
        boundaries = np.flatnonzero(self._in_word[1:] != self._in_word[:-1])
        self.starts = boundaries[0::2].copy()
        self.ends = boundaries[1::2]
        self.firsts = np.searchsorted(self.starts, texts.offsets)
        self.counts = np.diff(self.firsts)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def joined(self) -> tuple[bytes, np.ndarray]:
        """A buffer of all words, each followed by one space, and their offsets in that buffer."""
        word_bytes = self._data[self._in_word[1:] | self._in_word[:-1]]
        return word_bytes.tobytes(), lengths_to_offsets(self.ends - self.starts + 1)

    @cached_property
    def array(self) -> pa.Array:
        """The words as an Arrow array, each with its trailing space."""
        data, offsets = self.joined
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    @cached_property
    def coded(self) -> pa.DictionaryArray:
        """The words, dictionary-encoded against this batch's vocabulary."""
        return pc.dictionary_encode(self.array)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, stable across batches."""
        vocabulary = self.coded.dictionary.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )
        return hashes[self.coded.indices.to_numpy()]

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every window of ``width`` words that fits within one text."""
        return concat_ranges(self.firsts[:-1], np.maximum(self.counts - width + 1, 0))


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the end offset of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges given by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def splitmix64(values: np.ndarray, seed: int) -> np.ndarray:
    """Apply a seeded pseudorandom permutation to 64-bit values (the SplitMix64 finalizer)."""
    mixed = values + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % 2**64)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    return mixed


def hash_windows(values: np.ndarray, width: int) -> np.ndarray:
    """Hash the window of ``width`` unsigned values at each position, truncating at the array end."""
    multiplier = np.uint64(0x9E3779B97F4A7C15).astype(values.dtype)
    hashes = values * multiplier
    for offset in range(1, width):
        hashes[:-offset] += values[offset:]
        hashes *= multiplier
    return hashes


def split_batch(
    batch: pa.RecordBatch, *text_columns: pa.Array
) -> Iterator[pa.RecordBatch]:
    """Split a batch into chunks of whole rows, by row count and the byte size of ``text_columns``."""
    cumulative_bytes = np.cumsum(
        sum(pc.binary_length(column).fill_null(0).to_numpy() for column in text_columns)
    )
    chunk_ids = cumulative_bytes // CHUNK_BYTES + np.arange(len(batch)) // CHUNK_ROWS
    chunk_starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    for start, end in pairwise([*chunk_starts, len(batch)]):
        yield batch.slice(start, end - start)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields mappings of column name to list or array."""
    schema = _parse_schema(schema)
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.record_batch(
                [columns[name] for name in arrow_schema.names], arrow_schema
            )

    return df.mapInArrow(process_batches, schema)


def map_rows(
    df: DataFrame,
    func: Callable[[Iterator[dict]], Iterable[Mapping]],
    schema: str,
    weigh: Callable[[Mapping], int] = lambda row: 0,
) -> DataFrame:
    """Run ``map_batches`` with a function that streams over a partition's rows, e.g. to do I/O."""
    return map_batches(
        df,
        lambda batches: rows_to_column_chunks(func(_iter_rows(batches)), weigh),
        schema,
    )


def rows_to_column_chunks(
    rows: Iterable[Mapping], weigh: Callable[[Mapping], int]
) -> Iterator[Columns]:
    """Group rows into columnar chunks, using ``weigh`` to estimate each row's size in bytes."""
    rows = iter(rows)
    for first_row in rows:
        chunk, chunk_bytes = [], 0
        for row in chain([first_row], rows):
            chunk.append(row)
            chunk_bytes += weigh(row)
            if chunk_bytes >= CHUNK_BYTES or len(chunk) >= CHUNK_ROWS:
                break
        yield {name: [row[name] for row in chunk] for name in first_row}


def map_texts(
    docs: DataFrame,
    func: Callable[[TextBatch], Columns],
    schema: str | StructType,
    keep: Sequence[str],
) -> DataFrame:
    """Return one row per document, with ``func``'s output and the ``keep`` columns in a ``row`` struct.

    Only the text and the ``keep`` columns are read, and only the latter come back from Python.
    """
    keeps_text = "text" in keep
    input_df = docs.select(
        pack_columns(keep), *([] if keeps_text else [F.col("text").cast("string")])
    )

    def get_text_column(batch: pa.RecordBatch) -> pa.Array:
        return batch["row"].field("text") if keeps_text else batch["text"]

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for chunk in split_batch(batch, get_text_column(batch)):
                yield {"row": chunk["row"], **func(TextBatch(get_text_column(chunk)))}

    return map_batches(
        input_df,
        process_batches,
        StructType([input_df.schema["row"], *_parse_schema(schema)]),
    )


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return chain.from_iterable(batch.to_pylist() for batch in batches)


def _parse_schema(schema: str | StructType) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema
