"""Tokenize documents and split them into pieces that fit a training sequence."""

import json
import os
from collections.abc import Callable, Iterator
from itertools import count, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from orderfeed.llm.arrays import from_byte_buffer, segment_positions, split_text_blocks
from orderfeed.llm.columns import text_or_empty

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
ID_BYTES = 4
_BLOCK_BYTES = 1 << 22

# Pre-tokenization pattern for byte-level BPE. The group avoids regex backtracking.
_BYTE_LEVEL_SPLIT_PATTERN = (
    r"(?:'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"
)


def tokenize_documents(
    docs: DataFrame,
    max_tokens: int = 2048,
    tokenizer_file: str | None = None,
    eos_id: int = 0,
) -> DataFrame:
    """Return one row per piece: ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``.

    Each text is tokenized in full and followed by ``eos_id``; null or empty text yields only that
    id. Only documents longer than ``max_tokens`` are split, with every piece full except the first.
    ``ids`` holds little-endian 32-bit integers. Rows are tokenized independently, regardless of
    their id or of duplicates. Other columns are ignored, and empty input produces empty output.

    ``tokenizer_file`` is a local ``tokenizers`` JSON file whose contents are sent to the tasks. It
    defaults to ``DEFAULT_TOKENIZER`` in the directory set by the ``TOKENIZER_DIR`` environment
    variable.
    """
    path = Path(tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    backend = TokenizerBackend(path.read_text(encoding="utf-8"))

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = None
        for batch in batches:
            encode = encode or backend.encoder()
            for block in split_text_blocks(batch["text"], _BLOCK_BYTES):
                texts = batch["text"][block].to_pylist()
                token_ids = [
                    np.append(encode(text), eos_id).astype("<u4") for text in texts
                ]
                yield _split_into_pieces(batch["doc_id"][block], token_ids, max_tokens)

    schema = docs.select("doc_id").schema.toDDL()
    schema += ", piece int, start long, length long, ids binary"
    return docs.select("doc_id", text_or_empty().alias("text")).mapInArrow(
        tokenize, schema
    )


class TokenizerBackend:
    """Selects the fastest compatible implementation for a tokenizer's JSON definition.

    Plain byte-level BPE uses ``tiktoken``, which is several times faster and gives the same ids.
    """

    def __init__(self, definition: str):
        config = json.loads(definition)
        self._definition = definition
        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self._ranks = None
        if _is_plain_byte_level(config):
            char_to_byte = _byte_alphabet()
            self._ranks = {
                token.translate(char_to_byte).encode("latin-1"): token_id
                for token, token_id in config["model"]["vocab"].items()
                if token not in self._added
            }

    def encoder(self) -> Callable[[str], np.ndarray]:
        if not self._ranks:
            return self._general_encoder()
        encoding = tiktoken.Encoding(
            "byte-level",
            pat_str=_BYTE_LEVEL_SPLIT_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens=self._added,
        )

        def encode(text: str) -> np.ndarray:
            try:
                return encoding.encode_to_numpy(text, allowed_special="all")
            except ValueError:
                # tiktoken's regex fails on a million consecutive whitespace characters.
                return self._general_encoder()(text)

        return encode

    def _general_encoder(self) -> Callable[[str], np.ndarray]:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return lambda text: np.array(
            tokenizer.encode(text, add_special_tokens=False).ids, "<u4"
        )


def _is_plain_byte_level(config: dict) -> bool:
    """Check for byte-level BPE with only standard pre-tokenization and ids in merge order."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    if (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel"):
        return False
    unsupported_options = (
        config["normalizer"],
        pre_tokenizer["add_prefix_space"] or not pre_tokenizer.get("use_regex", True),
        *map(model.get, ("dropout", "continuing_subword_prefix", "end_of_word_suffix")),
        *(
            t["lstrip"] or t["rstrip"] or t["single_word"]
            for t in config["added_tokens"]
        ),
    )
    merged_ids = (
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    )
    return not any(unsupported_options) and all(
        prev < curr for prev, curr in pairwise(merged_ids)
    )


def _byte_alphabet() -> dict[int, int]:
    """Map vocabulary code points from 256 up to their bytes. Visible bytes represent themselves."""
    escaped_bytes = (
        byte for byte in range(256) if not chr(byte).isprintable() or chr(byte) == " "
    )
    return dict(zip(count(256), escaped_bytes))


def _split_into_pieces(
    doc_ids: pa.Array, token_ids: list[np.ndarray], max_tokens: int
) -> pa.RecordBatch:
    lengths = np.array(list(map(len, token_ids)))
    piece_counts = -(-lengths // max_tokens)
    doc_idx = np.repeat(np.arange(len(token_ids)), piece_counts)
    piece_idx = segment_positions(piece_counts)
    ends = lengths[doc_idx] - (piece_counts[doc_idx] - 1 - piece_idx) * max_tokens
    starts = np.maximum(ends - max_tokens, 0)
    offsets = ID_BYTES * np.append(0, np.cumsum(ends - starts))
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": starts,
            "length": ends - starts,
            "ids": from_byte_buffer(
                np.concatenate(token_ids).view(np.uint8), offsets
            ).cast(pa.binary()),
        }
    )
