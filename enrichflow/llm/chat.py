"""Encode conversations as token ids with a loss mask, and decode them back into turns.

A turn is formatted as ``<|im_start|>role\\ntext<|im_end|>\\n``. Role and text are encoded as separate
segments, and the two special token ids are inserted around them. As a result, no token can cross a
mask boundary and no text can produce a special token id. Special token strings in the text are
also escaped, so the formatted text is safe to re-tokenize with special tokens allowed.
"""

import base64
import hashlib
import os
import re
from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from operator import itemgetter
from pathlib import Path
from urllib.parse import quote, unquote

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrichflow.llm.texts import (
    Columns,
    rows_to_column_chunks,
    map_batches,
    map_rows,
    lengths_to_offsets,
)

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

# Pre-tokenization pattern used by GPT-2 and similar byte-level BPE tokenizers.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# BPE merging is quadratic in the length of an unbroken run, so text is encoded in slices. Slices
# end before a word's leading space, which is already a token boundary; only a run longer than a
# slice is split elsewhere.
_SLICE_PATTERN = re.compile(r".{1,4096}(?= \S|\Z)|.{4096}", re.DOTALL)

_PART_KEY_SCHEMA = "conv_id bigint, section bigint, part int"


def load_tokenizer(path: str | None = None) -> tiktoken.Encoding:
    """Load a tokenizer from a BPE ranks file, assigning the last two ids to the special tokens.

    Defaults to ``byte_bpe_50k.tiktoken`` in the ``TOKENIZER_DIR`` directory. The tokenizer is
    broadcast to executors, so they do not need the file.
    """
    ranks_file = Path(
        path or Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    )
    lines = (line.split() for line in ranks_file.read_bytes().splitlines() if line)
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    next_id = max(ranks.values()) + 1
    special_tokens = {TURN_START: next_id, TURN_END: next_id + 1}
    return tiktoken.Encoding(
        ranks_file.stem,
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=special_tokens,
    )


def escape(text: str) -> str:
    """Insert an extra backslash into every ``<|``, ``<\\|`` and so on, so that no ``<|`` remains."""
    return re.sub(r"<(?=\\*\|)", r"<\\", text)


def unescape(text: str) -> str:
    """Remove the backslashes inserted by ``escape``."""
    return re.sub(r"<\\(?=\\*\|)", "<", text)


def format_conversations(
    turns: DataFrame,
    tokenizer: tiktoken.Encoding,
    loss_role: str = "assistant",
    section_turns: int = 1024,
    part_chars: int = 1_000_000,
) -> DataFrame:
    """Format and tokenize conversations, masking the loss to the text of ``loss_role`` turns.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. The result has ``conv_id``,
    ``section``, ``part``, ``input_ids``, ``loss_mask`` and the formatted ``text``.

    A typical conversation produces one row. To bound task and row size for very large ones, turn
    numbers are bucketed into sections of ``section_turns``, and a section starts a new part at the
    first turn after ``part_chars`` characters. Concatenating the parts in order gives the full
    conversation.

    A null role or text is treated as empty. Turns with a null number sort last, ties are broken by
    role and text, duplicate rows are kept, and rows with a null ``conv_id`` form one conversation.
    """
    broadcast_tokenizer = turns.sparkSession.sparkContext.broadcast(tokenizer)
    sorted_df = (
        turns.select(
            F.col("conv_id").cast("bigint"),
            F.floor(F.col("turn") / section_turns).alias("section"),
            "turn",
            *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")),
        )
        .repartition("conv_id", "section")
        .sortWithinPartitions("conv_id", "section", "turn", "role", "text")
    )

    def encode_parts(rows: Iterable[dict]) -> Iterator[dict]:
        for (conv_id, section), section_rows in groupby(
            rows, itemgetter("conv_id", "section")
        ):
            for part_idx, part in enumerate(
                _split_into_parts(section_rows, part_chars)
            ):
                encoded = _encode_part(part, broadcast_tokenizer.value, loss_role)
                yield {
                    "conv_id": conv_id,
                    "section": section,
                    "part": part_idx,
                    **encoded,
                }

    schema = f"{_PART_KEY_SCHEMA}, input_ids array<int>, loss_mask array<boolean>, text string"
    return map_rows(
        sorted_df, encode_parts, schema, weigh=lambda part: len(part["text"])
    )


def decode_turns(formatted_df: DataFrame, tokenizer: tiktoken.Encoding) -> DataFrame:
    """Decode formatted parts into one row per turn, using only their token ids and loss masks.

    Each row has the part's key columns, the turn's ``position`` within the part, its unescaped
    ``role``, ``text`` and ``loss_text`` (the text covered by the loss mask), and its formatted
    length as ``formatted_chars``.
    """
    broadcast_tokenizer = formatted_df.sparkSession.sparkContext.broadcast(tokenizer)

    def iter_turns(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            keys = batch.select(["conv_id", "section", "part"]).to_pylist()
            for key, input_ids, loss_mask in zip(
                keys, batch["input_ids"], batch["loss_mask"]
            ):
                arrays = (
                    array.values.to_numpy(zero_copy_only=False)
                    for array in (input_ids, loss_mask)
                )
                for position, turn in enumerate(
                    _decode_part(*arrays, broadcast_tokenizer.value)
                ):
                    yield {**key, "position": position, **turn}

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return rows_to_column_chunks(
            iter_turns(batches), weigh=itemgetter("formatted_chars")
        )

    turn_schema = "position int, role string, text string, loss_text string, formatted_chars bigint"
    return map_batches(
        formatted_df.drop("text"), decode_batches, f"{_PART_KEY_SCHEMA}, {turn_schema}"
    )


def compute_transcript_digests(turns: DataFrame) -> DataFrame:
    """Aggregate the output of ``decode_turns`` per conversation, for auditing against the source.

    ``turns_sha256`` hashes each turn's role and text, each followed by a newline. ``loss_sha256``
    hashes all text covered by the loss mask. A digest cannot be computed in parallel, so a single
    task streams each conversation's turns, keeping only the running digests in memory.
    """

    def compute_digests(rows: Iterable[dict]) -> Iterator[dict]:
        for conv_id, conv_turns in groupby(rows, itemgetter("conv_id")):
            turns_hash = hashlib.sha256()
            loss_hash = hashlib.sha256()
            counts = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
            for turn in conv_turns:
                turns_hash.update(f"{turn['role']}\n{turn['text']}\n".encode())
                loss_hash.update(turn["loss_text"].encode())
                counts["n_turns"] += 1
                counts["loss_chars"] += len(turn["loss_text"])
                counts["formatted_chars"] += turn["formatted_chars"]
            digests = {
                "turns_sha256": turns_hash.hexdigest(),
                "loss_sha256": loss_hash.hexdigest(),
            }
            yield {"conv_id": conv_id, **counts, **digests}

    sorted_df = turns.repartition("conv_id").sortWithinPartitions(
        "conv_id", F.asc_nulls_last("section"), "part", "position"
    )
    schema = (
        "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, "
        "loss_sha256 string, formatted_chars bigint"
    )
    return map_rows(sorted_df, compute_digests, schema)


def _split_into_parts(turns: Iterable[dict], part_chars: int) -> Iterator[list[dict]]:
    part, char_count = [], 0
    for turn in turns:
        if char_count >= part_chars:
            yield part
            part, char_count = [], 0
        part.append(turn)
        char_count += (
            len(TURN_START) + len(turn["role"]) + len(turn["text"]) + len(TURN_END)
        )
    yield part


def _encode_part(
    turns: list[dict], tokenizer: tiktoken.Encoding, loss_role: str
) -> dict:
    """Encode each turn as three segments (header, text, footer) and build the loss mask."""
    start_id, end_id = map(tokenizer.encode_single_token, (TURN_START, TURN_END))
    footer_ids = [end_id, *tokenizer.encode_ordinary("\n")]
    segments, text_pieces = [], []
    for turn in turns:
        header = quote(turn["role"]) + "\n"
        text = escape(turn["text"])
        segments += [
            [start_id, *_encode(header, tokenizer)],
            _encode(text, tokenizer),
            footer_ids,
        ]
        text_pieces += [TURN_START, header, text, TURN_END, "\n"]

    offsets = lengths_to_offsets([len(segment) for segment in segments])
    loss_segments = (
        3 * np.flatnonzero([turn["role"] == loss_role for turn in turns]) + 1
    )
    mask_deltas = np.zeros(offsets[-1], np.int8)
    mask_deltas[offsets[loss_segments]] += 1
    mask_deltas[offsets[loss_segments + 1]] -= 1
    return {
        "input_ids": np.concatenate(
            [np.array(segment, np.int32) for segment in segments]
        ),
        "loss_mask": np.cumsum(mask_deltas) > 0,
        "text": "".join(text_pieces),
    }


def _encode(text: str, tokenizer: tiktoken.Encoding) -> list[int]:
    return list(
        chain.from_iterable(
            map(tokenizer.encode_ordinary, _SLICE_PATTERN.findall(text))
        )
    )


def _decode_part(
    input_ids: np.ndarray, loss_mask: np.ndarray, tokenizer: tiktoken.Encoding
) -> Iterator[dict]:
    start_id, end_id = map(tokenizer.encode_single_token, (TURN_START, TURN_END))
    for start, end in zip(
        np.flatnonzero(input_ids == start_id),
        np.flatnonzero(input_ids == end_id),
        strict=True,
    ):
        content = tokenizer.decode(input_ids[start + 1 : end].tolist())
        role, _, text = content.partition("\n")
        turn_slice = slice(start, end + 2)
        yield {
            "role": unquote(role),
            "text": unescape(text),
            "loss_text": unescape(
                tokenizer.decode(input_ids[turn_slice][loss_mask[turn_slice]].tolist())
            ),
            "formatted_chars": len(f"{TURN_START}{TURN_END}\n") + len(content),
        }
