"""Byte-level BPE tokenization in Spark tasks, run once per distinct word instead of per occurrence.

A byte-level BPE tokenizer never merges across a boundary where whitespace follows other text or
punctuation follows a letter. Texts are split into pieces at these boundaries, and pieces that a
task has already seen are read from a cache instead of being encoded again.
"""

import json
import os
import re
import zlib
from collections.abc import Callable, Sequence
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from safralake.llm.batches import (
    lengths_to_bounds,
    to_binary_array,
    is_whitespace,
    to_list_array,
    get_binary_buffers,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
# Every batch re-indexes the cached pieces, so use larger batches than elsewhere.
ENCODE_BATCH_BYTES = 2_000_000

_REMEMBERED_PIECES = 500_000
_PUNCTUATION = ".,"
_PLAIN_WORD_PATTERN = "^ [A-Za-zÀ-ÖØ-öø-ÿ]+$"
# Matches byte-level tokens in which a space may follow the last byte of a plain-word letter.
_CROSS_WORD_TOKEN_RE = re.compile("(?:[A-Za-z]|Ã.|^[^Ġ])Ġ")
# UTF-8 lead bytes of non-ASCII whitespace characters.
_TWO_BYTE_WHITESPACE_LEAD = 0xC2
_THREE_BYTE_WHITESPACE_LEADS = (0xE1, 0xE2, 0xE3)


def broadcast_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Broadcast a ``tokenizers`` JSON file, defaulting to the one in ``TOKENIZER_DIR``.

    Only the driver needs the file. Raises ``ValueError`` unless it is plain byte-level BPE.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    with open(path, encoding="utf-8") as file:
        tokenizer_json = file.read()
    if not _is_plain_byte_level(json.loads(tokenizer_json)):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    return spark.sparkContext.broadcast(tokenizer_json)


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        not config["normalizer"]
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and "merges" in model
        and not (model.get("dropout") or model.get("ignore_merges"))
        and all(
            not re.search(rf"[\s{_PUNCTUATION}]", token["content"])
            and not (token["lstrip"] or token["rstrip"] or token["single_word"])
            for token in config["added_tokens"]
        )
    )


def load_tokenizer(tokenizer_json: str) -> Tokenizer:
    """Load a tokenizer from a JSON string, with truncation and padding disabled."""
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def ids_crc32(ids: np.ndarray) -> int:
    """Return the CRC-32 of ``ids`` serialized as little-endian unsigned 32-bit integers."""
    return zlib.crc32(ids.astype("<u4"))


def _find_piece_bounds(text_bounds: np.ndarray, data: np.ndarray) -> np.ndarray:
    is_space = is_whitespace(data)
    maybe_space = is_space.copy()
    maybe_space[1:] |= data[:-1] == _TWO_BYTE_WHITESPACE_LEAD
    for lead_byte in _THREE_BYTE_WHITESPACE_LEADS:
        maybe_space[2:] |= data[:-2] == lead_byte
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~maybe_space[:-1]
    after_letter = (data[:-1] >= ord("a")) & (data[:-1] <= ord("z"))
    for punctuation_byte in _PUNCTUATION.encode():
        is_boundary[1:-1] |= after_letter & (data[1:] == punctuation_byte)
    is_boundary[text_bounds] = True
    return np.flatnonzero(is_boundary)


class PieceCache:
    """A bounded cache that maps each text piece to a list of integers."""

    def __init__(self):
        self._pieces = pa.array([], pa.large_binary())
        self._values = pa.array([], pa.list_(pa.int32()))

    def apply(
        self, compute: Callable[[pa.Array, int], pa.ListArray], texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the per-text bounds and the concatenated values of all pieces.

        ``compute`` receives the uncached pieces, plain words first, and the number of plain words.
        Plain words need no further splitting.
        """
        text_bounds, data = get_binary_buffers(texts)
        piece_bounds = _find_piece_bounds(text_bounds, data)
        n_cached = len(self._pieces)
        encoded = pa.concat_arrays(
            [self._pieces, to_binary_array(piece_bounds, data)]
        ).dictionary_encode()
        new_pieces = encoded.dictionary[n_cached:].cast(pa.large_string())
        is_plain = np.asarray(pc.match_substring_regex(new_pieces, _PLAIN_WORD_PATTERN))
        order = np.argsort(~is_plain, kind="stable")
        new_values = compute(new_pieces.take(order), is_plain.sum()).take(
            np.argsort(order)
        )
        values = pa.concat_arrays([self._values, new_values])
        piece_values = values.take(encoded.indices[n_cached:])
        # Frequent pieces tend to appear early, so evict the newest entries when the cache is full.
        cache_size = (
            len(values)
            if len(values) <= _REMEMBERED_PIECES
            else _REMEMBERED_PIECES // 2
        )
        self._pieces, self._values = (
            encoded.dictionary[:cache_size],
            values[:cache_size],
        )
        bounds = piece_values.offsets.to_numpy()[
            np.searchsorted(piece_bounds, text_bounds)
        ]
        return bounds.astype(np.int64), piece_values.values.to_numpy()


def _encode_texts(tokenizer: Tokenizer, texts: Sequence[str]) -> list[int]:
    """Encode each text independently and return the concatenated token ids."""
    encode = tokenizer.encode_batch_fast
    return encode([texts], is_pretokenized=True, add_special_tokens=False)[0].ids


class Encoder:
    """Produces the same ids as ``tokenizers`` does for full texts, without adding special tokens."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = load_tokenizer(tokenizer_json)
        self._memo = PieceCache()
        vocabulary = self._tokenizer.get_vocab()
        self._unsplit = Tokenizer(self._tokenizer.model)
        self._unsplit.pre_tokenizer = ByteLevel(add_prefix_space=False, use_regex=False)
        added_tokens = self._tokenizer.get_added_tokens_decoder()
        self._words_stay_apart = not (
            any(map(_CROSS_WORD_TOKEN_RE.search, vocabulary))
            or any(token.content.isalpha() for token in added_tokens.values())
        )
        self.largest_id = max(vocabulary.values())
        # Byte-level tokens use one character per byte, so string length equals byte length.
        self._token_bytes = np.zeros(self.largest_id + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        for token_id, token in added_tokens.items():
            self._token_bytes[token_id] = len(token.content.encode())

    def _encode_pieces(self, pieces: pa.Array, n_plain: int) -> pa.ListArray:
        """Encode pieces, concatenating plain words where safe, which encodes them twice as fast."""
        texts = pieces.to_numpy(zero_copy_only=False)
        n_words = n_plain * self._words_stay_apart
        word_ids = (
            _encode_texts(self._unsplit, ["".join(chunk)])
            for chunk in batched(texts[:n_words], 64)
        )
        other_ids = (
            _encode_texts(self._tokenizer, chunk)
            for chunk in batched(texts[n_words:], 64)
        )
        ids = np.fromiter(chain.from_iterable(chain(word_ids, other_ids)), np.int32)
        bounds = np.searchsorted(
            lengths_to_bounds(self._token_bytes[ids]), get_binary_buffers(pieces)[0]
        )
        return to_list_array(bounds, ids)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the per-text bounds and the concatenated token ids."""
        return self._memo.apply(self._encode_pieces, texts)

    def encode_documents(
        self, texts: pa.Array, end_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the per-text bounds and token ids, with ``end_id`` appended to each text."""
        bounds, ids = self.encode(texts)
        return bounds + np.arange(len(bounds)), np.insert(ids, bounds[1:], end_id)
