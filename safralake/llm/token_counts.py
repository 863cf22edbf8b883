"""Compute exact token counts for every prefix of every text using dynamic programming.

Truncating a text can change its last tokens, so a prefix's count cannot be derived from the full
encoding, and it may even decrease as the prefix grows. However, dropping the last token of a BPE
encoding gives the encoding of the remaining text, and a token sequence is a valid encoding if and
only if every adjacent pair is (Berglund and van der Merwe, 2023). So exactly one of the tokens
ending at a given byte can follow the last token of the preceding prefix, and the count at that
byte is that prefix's count plus one.

:func:`prefix_token_counts` computes the counts; the column functions query them.
"""

import codecs
import re
from collections.abc import Iterator
from functools import lru_cache, partial

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    get,
    least,
    lit,
    size,
    transform,
    when,
)
from tokenizers.models import Model

from safralake.llm.batches import rebatch_by_size, to_list_array, get_binary_buffers
from safralake.llm.corpus import map_batches, sanitize_text
from safralake.llm.tokenizing import (
    ENCODE_BATCH_BYTES,
    PieceCache,
    load_tokenizer,
    broadcast_tokenizer,
)

# Unicode whitespace: Python's definition, excluding four separator control characters.
_WHITESPACE_CHARS = frozenset(filter(str.isspace, map(chr, range(0x3001)))) - set(
    "\x1c\x1d\x1e\x1f"
)
# Contractions that the pre-tokenizer splits in two when their last letter is truncated.
_LONG_CONTRACTIONS = ("'re", "'ve", "'ll")
# Byte-level alphabet: printable Latin-1 characters map to themselves, and the remaining bytes map
# to code points starting at U+0100, so a space becomes "Ġ".
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_UNICODE = "".join(
    chr(
        0x100 + _NON_PRINTABLE_BYTES.index(byte)
        if byte in _NON_PRINTABLE_BYTES
        else byte
    )
    for byte in range(0x100)
)


def prefix_token_counts(
    docs: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``prefix_tokens`` (one count per character) for each row.

    ``prefix_tokens[i]`` is the token count of the first ``i + 1`` code points, encoded on their own
    without adding special tokens; a special token's string inside a text counts as that token. Null
    or empty text yields an empty array. Null and duplicate ids pass through. No shuffle is needed.
    Very long texts are processed in full, at four bytes per character.
    """
    count_fn = partial(
        _count_batches, broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    )
    return docs.select(col("doc_id").cast("long"), sanitize_text()).transform(
        map_batches, count_fn, "doc_id long, n_bytes long, prefix_tokens array<int>"
    )


def total_tokens(counts: str = "prefix_tokens") -> Column:
    """Return the token count of the full text."""
    return tokens_in_prefix(size(counts), counts)


def tokens_in_prefix(n_chars: int | Column, counts: str = "prefix_tokens") -> Column:
    """Return the token count of the text truncated to ``n_chars`` code points."""
    last_index = least(lit(n_chars), size(counts)).cast("int") - 1
    return coalesce(get(counts, last_index), lit(0)).cast("long")


def longest_prefix_within(
    budget: int | Column, counts: str = "prefix_tokens"
) -> Column:
    """Return the length in code points of the longest prefix with at most ``budget`` tokens."""
    valid_lengths = transform(counts, lambda count, i: when(count <= budget, i + 1))
    return coalesce(array_max(valid_lengths), lit(0)).cast("long")


def _count_batches(
    tokenizer: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counter = _PrefixCounter(tokenizer.value)
    cache = PieceCache()
    for batch in rebatch_by_size(batches, ENCODE_BATCH_BYTES):
        bounds, deltas = cache.apply(counter.steps, batch["text"])
        cumulative = np.cumsum(np.insert(deltas, 0, 0), dtype=np.int32)
        counts = cumulative[1:] - np.repeat(cumulative[bounds[:-1]], np.diff(bounds))
        char_ends = np.flatnonzero(
            np.roll(get_binary_buffers(batch["text"])[1] & 0xC0 != 0x80, -1)
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(bounds),
                "prefix_tokens": to_list_array(
                    np.searchsorted(char_ends, bounds), counts[char_ends]
                ),
            }
        )


class _PrefixCounter:
    """Computes prefix token counts within a piece of text, with one count per byte."""

    def __init__(self, tokenizer_json: str):
        tokenizer = load_tokenizer(tokenizer_json)
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._vocabulary = ahocorasick.Automaton()
        for token in tokenizer.get_vocab(with_added_tokens=False):
            self._vocabulary.add_word(token, token)
        self._vocabulary.make_automaton()
        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        patterns = map(re.escape, sorted(added_tokens, key=len, reverse=True))
        self._added = re.compile("|".join(patterns) or "(?!)")
        self._can_follow = lru_cache(maxsize=1 << 18)(
            partial(_is_valid_token_pair, tokenizer.model)
        )

    def steps(self, pieces: pa.Array, n_plain: int) -> pa.ListArray:
        """Return the change in token count at each byte of each piece."""
        counts = []
        decoded = codecs.charmap_decode(
            get_binary_buffers(pieces[:n_plain])[1], None, _BYTE_TO_UNICODE
        )
        for word in re.findall("Ġ[^Ġ]+", decoded[0]):
            counts += self._word_counts(word, 0)
        for piece in pieces[n_plain:].to_numpy(zero_copy_only=False):
            counts += self._piece_counts(piece)
        counts = np.array(counts, np.int32)
        bounds = get_binary_buffers(pieces)[0]
        prev_counts = np.roll(counts, 1)
        prev_counts[bounds[:-1]] = 0
        return to_list_array(bounds, counts - prev_counts)

    def _piece_counts(self, piece: str) -> list[int]:
        if not self._added.search(piece):
            return self._ordinary_counts(piece, 0)
        counts, start = [0], 0
        for match in self._added.finditer(piece):
            # An added token is encoded as ordinary text until the prefix includes its last character.
            base = counts[-1]
            counts += [
                base + count
                for count in self._piece_counts(piece[start : match.end() - 1])
            ]
            count_before_match = counts[-1 - len(match[0][:-1].encode())]
            counts += [count_before_match + 1] * len(match[0][-1].encode())
            start = match.end()
        return counts[1:] + self._ordinary_counts(piece[start:], counts[-1])

    def _ordinary_counts(self, text: str, base: int) -> list[int]:
        counts, prev_word, prev_base = [], "", base
        for word, (start, _) in self._split(text):
            word_counts = self._word_counts(word, base)
            next_base = word_counts[-1]
            if word in _LONG_CONTRACTIONS:
                word_counts[1] = base + 2
            elif (
                start
                and text[start] in _WHITESPACE_CHARS
                and text[start - 1] in _WHITESPACE_CHARS
            ):
                # The last character of a whitespace run is split off only when other text follows.
                char_bytes = len(text[start].encode())
                word_counts[char_bytes - 1] = self._word_counts(
                    prev_word + word[:char_bytes], prev_base
                )[-1]
            counts += word_counts
            prev_word, prev_base, base = word, base, next_base
        return counts

    def _word_counts(self, word: str, base: int) -> list[int]:
        last_tokens, counts, position = [""], [base], 0
        for end, token in self._vocabulary.iter(word):
            if end == position and self._can_follow(last_tokens[-len(token)], token):
                counts.append(counts[-len(token)] + 1)
                last_tokens.append(token)
                position += 1
        return counts[1:]


def _is_valid_token_pair(model: Model, left: str, right: str) -> bool:
    encoded = [token.value for token in model.tokenize(left + right)]
    return encoded == ([left, right] if left else [right])
