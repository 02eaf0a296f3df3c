"""Encode texts to token ids and decode them with a byte-level BPE vocabulary in the tokenizers library's JSON format.

BPE merges and decoding are implemented here. The library is only used for normalization and pre-tokenization, because
those steps depend on its own Unicode tables.
"""

from __future__ import annotations

import json
import re
import struct
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolag.llm.arrays import Ragged, from_binary, to_binary_array, to_list_array
from aerolag.llm.backtracking import BacktrackingEncoder
from aerolag.llm.batches import ColumnBatch, add_batch_columns

_TOKEN_ID_DTYPE = np.dtype("<u4")
# The cache needs no eviction: the first chunks a worker sees include all the frequent ones.
_MAX_CACHED_CHUNKS = 690_000
_MAX_CACHED_CHUNK_BYTES = 64

# A byte-level vocabulary maps printable bytes to themselves and all other bytes to code points starting at U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
    chr(0x100 + index): byte
    for index, byte in enumerate(sorted(set(range(0x100)) - set(_PRINTABLE_BYTES)))
}
# Code point offset added to the last character of a word, replacing the vocabulary's end-of-word suffix.
_WORD_END_SHIFT = 0x200
# Pre-tokenizer regex used by vocabularies that discard whitespace.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

_OTHER, _SPACE, _LETTER, _STOP, _IN_WIDE_SPACE = range(5)
_BYTE_CLASS_TABLE = np.full(256, _OTHER, np.uint8)
_BYTE_CLASS_TABLE[list(b" \t\n\v\f\r")] = _SPACE
_BYTE_CLASS_TABLE[[byte for byte in range(0x80) if chr(byte).isalpha()]] = _LETTER
_BYTE_CLASS_TABLE[list(b".,")] = _STOP
# Every non-ASCII whitespace character has one of these as its second-to-last UTF-8 byte.
_BYTE_CLASS_TABLE[[0x80, 0x81, 0x9A, 0xC2]] = _IN_WIDE_SPACE


def encode_texts(
    docs: DataFrame, tokenizer_file: str, text: str = "text", decode_again: bool = False
) -> DataFrame:
    """Tokenize texts in one pass without a shuffle, adding ``n_tokens`` and ``ids`` (packed little-endian uint32).

    The ids match the tokenizers library with no truncation, padding or added special tokens; special tokens that appear
    literally in a text are recognized. Null and empty texts produce no ids, and duplicate rows get identical ids. With
    ``decode_again``, the same pass also adds ``decoded`` (see `decode_ids`). A 20 MB text needs about 300 MB of memory.
    """
    config_broadcast = _broadcast_tokenizer_config(docs, tokenizer_file)
    schema = "n_tokens long, ids binary" + (", decoded string" if decode_again else "")

    def make_batch_encoder():
        return partial(
            _encode,
            _get_or_build(_TextEncoder, config_broadcast),
            _get_or_build(_Decoder, config_broadcast) if decode_again else None,
        )

    return add_batch_columns(
        docs,
        [F.make_valid_utf8(text)],
        schema,
        make_batch_encoder,
        slice_bytes=2 * 2**20,
    )


def decode_ids(
    encoded_df: DataFrame, tokenizer_file: str, ids: str = "ids"
) -> DataFrame:
    """Decode token ids into a ``decoded`` column, matching the tokenizers library with special tokens included.

    If the vocabulary has no decoder, tokens are joined with spaces. Null decodes to an empty string, and
    out-of-vocabulary ids are skipped.
    """
    config_broadcast = _broadcast_tokenizer_config(encoded_df, tokenizer_file)
    return add_batch_columns(
        encoded_df,
        [ids],
        "decoded string",
        lambda: _get_or_build(_Decoder, config_broadcast).decode,
    )


class _TextEncoder:
    """Splits texts into chunks at guaranteed token boundaries and encodes each distinct chunk once."""

    def __init__(self, config: dict):
        model = config["model"]
        self._suffix = model.get("end_of_word_suffix") or ""
        self._special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        special_patterns = map(re.escape, sorted(self._special, key=len, reverse=True))
        self._split_at_special = re.compile(
            f"({'|'.join(special_patterns) or '(?!)'})"
        ).split

        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self._words = BacktrackingEncoder(
            {
                self._symbols(token): token_id
                for token, token_id in model["vocab"].items()
            },
            [(left, self._symbols(right)) for left, right in merges],
        )
        config_without_vocab = {
            **config,
            "added_tokens": [],
            "model": {**model, "vocab": {}, "merges": []},
        }
        tokenizer = tokenizers.Tokenizer.from_str(json.dumps(config_without_vocab))
        self._normalize = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> Ragged:
        data, text_bounds = from_binary(texts)
        chunk_bounds = _find_chunk_bounds(data, text_bounds)
        chunks = to_binary_array(data, chunk_bounds).dictionary_encode()
        cache = self._known
        encoded_chunks = [
            cache.get(chunk) or self._encode_chunk(chunk)
            for chunk in chunks.dictionary.to_numpy(False)
        ]
        packed_ids = from_binary(
            pa.array(encoded_chunks, pa.large_binary()).take(chunks.indices)
        )
        return Ragged(
            packed_ids.values.view(_TOKEN_ID_DTYPE),
            packed_ids.offsets[np.searchsorted(chunk_bounds, text_bounds)]
            // _TOKEN_ID_DTYPE.itemsize,
        )

    def _encode_chunk(self, chunk: bytes) -> bytes:
        ids = []
        for part in self._split_at_special(chunk.decode()):
            if part in self._special:
                ids.append(self._special[part])
            else:
                for word, _ in self._split(self._normalize(part)):
                    ids += self._words.encode(
                        _mark_word_end(word) if self._suffix else word
                    )
        packed_ids = struct.pack(f"<{len(ids)}I", *ids)
        if (
            len(self._known) < _MAX_CACHED_CHUNKS
            and len(chunk) <= _MAX_CACHED_CHUNK_BYTES
        ):
            self._known[chunk] = packed_ids
        return packed_ids

    def _symbols(self, token: str) -> str:
        stem = token.removesuffix(self._suffix)
        return _mark_word_end(stem) if stem and stem != token else token


class _Decoder:
    """Decodes token ids using an Arrow array as the lookup table: one buffer of token bytes with an offset per id."""

    def __init__(self, config: dict):
        id_to_token = {
            token_id: token for token, token_id in config["model"]["vocab"].items()
        }
        id_to_token |= {
            token["id"]: token["content"] for token in config["added_tokens"]
        }
        self._restores_bytes = config["decoder"] is not None
        to_bytes = _original_bytes if self._restores_bytes else str.encode
        self._table = pa.array(
            [
                to_bytes(id_to_token.get(token_id, ""))
                for token_id in range(max(id_to_token) + 1)
            ],
            pa.binary(),
        )
        self._is_token = np.isin(np.arange(len(self._table) + 1), list(id_to_token))

    def decode(self, packed_ids: pa.Array) -> ColumnBatch:
        data, offsets = from_binary(packed_ids)
        if (offsets % _TOKEN_ID_DTYPE.itemsize).any():
            raise ValueError("Packed ids take four bytes each")
        ids = data.view(_TOKEN_ID_DTYPE)
        offsets = offsets // _TOKEN_ID_DTYPE.itemsize
        oov_indices = np.flatnonzero(~self._is_token.take(ids, mode="clip"))
        tokens = to_list_array(
            self._table.take(np.delete(ids, oov_indices)),
            offsets - np.searchsorted(oov_indices, offsets),
        )
        if self._restores_bytes:
            return {
                "decoded": [
                    raw.decode(errors="replace")
                    for raw in pc.binary_join(tokens, b"").to_pylist()
                ]
            }
        return {"decoded": pc.binary_join(tokens, b" ").view(pa.string())}


def _encode(
    encoder: _TextEncoder, decoder: _Decoder | None, texts: pa.Array
) -> ColumnBatch:
    ids = encoder.encode(texts)
    columns = {"n_tokens": ids.lengths, "ids": to_binary_array(*ids)}
    return {**columns, **decoder.decode(columns["ids"])} if decoder else columns


def _mark_word_end(word: str) -> str:
    return word[:-1] + chr(ord(word[-1]) + _WORD_END_SHIFT)


def _original_bytes(token: str) -> bytes:
    is_byte_level = all(character in _CHAR_TO_BYTE for character in token)
    return bytes(map(_CHAR_TO_BYTE.get, token)) if is_byte_level else token.encode()


def _find_chunk_bounds(data: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
    """Return guaranteed word boundaries: before a run of whitespace, and between a letter and a period or comma."""
    byte_classes = _BYTE_CLASS_TABLE.take(data)
    is_non_space = byte_classes != _SPACE
    is_non_space[1:] &= (byte_classes[:-1] != _IN_WIDE_SPACE) | (data[1:] < 0x80)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (byte_classes[1:] == _SPACE) & is_non_space[:-1] | (
        byte_classes[1:] == _STOP
    ) & (byte_classes[:-1] == _LETTER)
    is_boundary[text_bounds] = True
    return np.flatnonzero(is_boundary)


def _broadcast_tokenizer_config(df: DataFrame, tokenizer_file: str) -> Broadcast:
    """Validate and broadcast the tokenizer config, whose size is independent of the data.

    Unsupported settings that would change the output raise ``ValueError``.
    """
    config = json.loads(Path(tokenizer_file).read_text(encoding="utf-8"))
    model = config["model"]
    pre_tokenizers = _get_pipeline_steps(config["pre_tokenizer"], "pretokenizers")
    support_checks = {
        "model": model["type"] == "BPE"
        and _CHAR_TO_BYTE.keys() <= model["vocab"].keys()
        and not any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        ),
        "normalizer": all(
            map(
                _is_supported_normalizer,
                _get_pipeline_steps(config["normalizer"], "normalizers"),
            )
        ),
        "pre_tokenizer": [step["type"] for step in pre_tokenizers[-1:]] == ["ByteLevel"]
        and (pre_tokenizers[-1].get("use_regex", True) or len(pre_tokenizers) > 1)
        and all(map(_is_supported_splitter, pre_tokenizers)),
        "decoder": config["decoder"] is None
        or config["decoder"]["type"] == "ByteLevel",
        "added_tokens": all(map(_is_supported_special, config["added_tokens"])),
    }
    if not all(support_checks.values()):
        raise ValueError(
            f"Unsupported {', '.join(section for section, is_supported in support_checks.items() if not is_supported)}"
        )
    return df.sparkSession.sparkContext.broadcast((config, {}))


def _get_or_build(codec_cls: type, config_broadcast: Broadcast):
    """Return the cached encoder or decoder, building it on first use.

    The cache lives in the broadcast value, which a Python worker reuses across tasks.
    """
    config, cache = config_broadcast.value
    if codec_cls.__name__ not in cache:
        cache[codec_cls.__name__] = codec_cls(config)
    return cache[codec_cls.__name__]


def _get_pipeline_steps(section: dict | None, steps_key: str) -> list[dict]:
    return [] if section is None else section.get(steps_key, [section])


def _is_supported_normalizer(step: dict) -> bool:
    collapses_whitespace = step == {
        "type": "Replace",
        "pattern": {"Regex": r"\s+"},
        "content": " ",
    }
    return collapses_whitespace or step["type"] in ("NFC", "NFD", "Lowercase")


def _is_supported_splitter(step: dict) -> bool:
    is_word_split = step == {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    }
    return is_word_split or step["type"] == "ByteLevel" and not step["add_prefix_space"]


def _is_supported_special(token: dict) -> bool:
    has_options = any(map(token.get, ("single_word", "lstrip", "rstrip", "normalized")))
    return not has_options and not re.search(r"[\s.,]", token["content"])
