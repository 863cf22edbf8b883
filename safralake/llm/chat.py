"""Format conversations with typed content parts as training text with a loss mask.

Each turn is rendered as ``<|im_start|>role\\n content <|im_end|>\\n``. A visitor flattens its parts
in order: text is written inline, and an image, audio clip or document is replaced by ``<|image|>``,
``<|audio|>`` or ``<|document|>`` and recorded with its URI and expanded token count.

Text is escaped to prevent marker injection: a backslash is inserted wherever ``<`` is followed by
zero or more backslashes and then ``|``. :func:`unescape` reverses this.
"""

import hashlib
import math
import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched, chain, groupby
from operator import itemgetter
from urllib.parse import quote, unquote

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, lit, struct
from pyspark.sql.pandas.types import from_arrow_schema

from safralake.llm.batches import lengths_to_bounds
from safralake.llm.corpus import map_batches, sanitize_text
from safralake.llm.tokenizing import ENCODE_BATCH_BYTES, Encoder, broadcast_tokenizer

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

_TURN_RE = re.compile(
    f"{re.escape(TURN_START)}([^\n]*)\n(.*?){re.escape(TURN_END)}\n", re.DOTALL
)
_NUMBER, _TEXT = pa.int64(), pa.string()
_SEGMENT_SCHEMA = pa.schema(
    {
        "conv_id": _NUMBER,
        "position": pa.struct({"stretch": _NUMBER, "segment": _NUMBER}),
        "is_whole": pa.bool_(),
        "text": _TEXT,
        "loss_spans": pa.list_(pa.struct({"start": _NUMBER, "end": _NUMBER})),
        "attachments": pa.list_(
            pa.struct(
                {"type": _TEXT, "uri": _TEXT, "offset": _NUMBER, "n_tokens": _NUMBER}
            )
        ),
        "n_tokens": _NUMBER,
    }
)
_SUMMARY_SCHEMA = pa.schema(
    {
        "conv_id": _NUMBER,
        "n_turns": _NUMBER,
        "turns_sha256": _TEXT,
        "loss_chars": _NUMBER,
        "loss_sha256": _TEXT,
        "formatted_chars": _NUMBER,
        "n_attachments": _NUMBER,
        "n_tokens": _NUMBER,
    }
)
_PARTIAL_AUDIT_SCHEMA = pa.schema(
    {
        "conv_id": _NUMBER,
        "summary": pa.struct(_SUMMARY_SCHEMA),
        "segment": pa.struct(_SEGMENT_SCHEMA),
    }
)


@dataclass(frozen=True)
class AttachmentTokenCost:
    """Token costs per attachment type. An attachment of unknown size costs ``unsized`` tokens."""

    patch_pixels: int = 28
    tokens_per_second: float = 25.0
    tokens_per_page: int = 512
    unsized: int = 256


def escape(text: str) -> str:
    """Escape every sequence in ``text`` that could start a marker."""
    return re.sub(r"<(\\*\|)", r"<\\\1", text)


def unescape(text: str) -> str:
    """Reverse :func:`escape`."""
    return re.sub(r"<\\(\\*\|)", r"<\1", text)


def parse_turns(formatted_text: str) -> list[tuple[str, str]]:
    """Parse formatted text into the role and unescaped content of each turn."""
    return [
        (unquote(role), unescape(content))
        for role, content in _TURN_RE.findall(formatted_text)
    ]


def as_text_parts(turns: DataFrame) -> DataFrame:
    """Convert each turn's plain ``text`` column to a ``parts`` array with a single text part."""
    part = struct(lit("text").alias("type"), sanitize_text())
    return turns.select("conv_id", "turn", "role", array(part).alias("parts"))


class _SegmentBuilder:
    """Visitor that builds a segment's output row from its turns and their parts."""

    def __init__(self, token_cost: AttachmentTokenCost, loss_roles: tuple[str, ...]):
        self._expansion = token_cost
        self._loss_roles = loss_roles
        self._written = []
        self._pending = []
        self._in_loss = False
        self._loss_spans = []
        self._attachments = []
        self._marker_tokens = 0
        self.n_chars = 0
        self.between_markers = [""]

    def visit_turn(self, role: str | None, parts: list[dict | None] | None) -> None:
        self._in_loss = role in self._loss_roles
        self._write_marker(TURN_START)
        self._write_text(f"{quote(role or '')}\n")
        visitors = {
            "text": self.visit_text,
            "image": self.visit_image,
            "audio": self.visit_audio,
            "document": self.visit_document,
        }
        for part in filter(None, parts or []):
            fallback = self.visit_document if part.get("uri") else self.visit_text
            visitors.get(part.get("type"), fallback)(part)
        self._write_marker(TURN_END)
        self._write_text("\n")

    def visit_text(self, part: dict) -> None:
        # Buffer adjacent parts and escape them together, since a marker could span two parts.
        self._pending.append(part.get("text") or "")

    def visit_image(self, part: dict) -> None:
        patch_cols, patch_rows = (
            math.ceil(_size(part, dimension) / self._expansion.patch_pixels)
            for dimension in ("width", "height")
        )
        self._attach("image", part, patch_cols * patch_rows)

    def visit_audio(self, part: dict) -> None:
        self._attach(
            "audio", part, _size(part, "seconds") * self._expansion.tokens_per_second
        )

    def visit_document(self, part: dict) -> None:
        self._attach(
            "document", part, _size(part, "pages") * self._expansion.tokens_per_page
        )

    def _attach(self, kind: str, part: dict, token_estimate: float) -> None:
        n_tokens = math.ceil(token_estimate) or self._expansion.unsized
        marker = f"<|{kind}|>"
        self._write_marker(marker, n_tokens)
        offset = self.n_chars - len(marker)
        self._attachments.append((kind, part.get("uri"), offset, n_tokens))

    def _write_text(self, text: str) -> None:
        self._written.append(text)
        self.between_markers[-1] += text
        self.n_chars += len(text)

    def _write_marker(self, marker: str, n_tokens: int = 1) -> None:
        text, self._pending = escape("".join(self._pending)), []
        if text and self._in_loss:
            self._loss_spans.append((self.n_chars, self.n_chars + len(text)))
        self._write_text(text)
        self._written.append(marker)
        self.between_markers.append("")
        self.n_chars += len(marker)
        self._marker_tokens += n_tokens

    def row(self, text_tokens: int) -> dict:
        return {
            "text": "".join(self._written),
            "loss_spans": self._loss_spans,
            "attachments": self._attachments,
            "n_tokens": self._marker_tokens + text_tokens,
        }


def _size(part: dict, field: str) -> float:
    value = part.get(field) or 0
    return value if 0 < value < 1 << 31 else 0


def format_conversations(
    turns: DataFrame,
    tokenizer_path: str | None = None,
    token_cost: AttachmentTokenCost = AttachmentTokenCost(),
    loss_roles: tuple[str, ...] = ("assistant",),
    stretch_turns: int = 1024,
    segment_chars: int = 1 << 20,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``parts`` as one row per segment.

    A part is a struct of ``type`` and any of ``text``, ``uri``, ``width``, ``height``, ``seconds``
    and ``pages``. Each output row has ``conv_id``, ``position``, ``text``, ``loss_spans`` (code
    point ranges of the text written by ``loss_roles``), ``attachments`` in placeholder order, and
    ``n_tokens``, which counts expanded attachments and one token per turn marker.

    A typical conversation produces a single segment with ``is_whole`` set. To distribute the work
    across tasks, very large conversations are split at turn boundaries, every ``stretch_turns``
    turn numbers and after ``segment_chars`` characters. Concatenating the segment texts in
    ``position`` order gives the full conversation.

    Duplicate turns are kept. Null turn numbers sort first, and ties are broken by role and content.
    Null roles, texts and parts are treated as empty, and rows with a null ``conv_id`` form one
    conversation. A part of unknown type is treated as a document if it has a ``uri``, and as text
    otherwise.
    """
    tokenizer = broadcast_tokenizer(turns.sparkSession, tokenizer_path)
    turn_bucket = expr(f"turn DIV {stretch_turns} AS stretch")
    key = struct(col("conv_id").cast("long").alias("conv_id"), turn_bucket).alias("key")
    is_single_bucket = F.count("*").over(Window.partitionBy("key.conv_id")) == 1
    buckets_df = turns.select(key).distinct().withColumn("is_alone", is_single_bucket)
    builder_factory = partial(_SegmentBuilder, token_cost, loss_roles)
    flatten = partial(_flatten_turns, tokenizer, builder_factory, segment_chars)
    return (
        turns.select(key, "turn", "role", "parts")
        .repartition("key")
        .join(buckets_df, "key", "left")
        .select("key.*", "is_alone", "turn", "role", "parts")
        .sortWithinPartitions("conv_id", "turn", "role", "parts")
        .transform(map_batches, flatten, from_arrow_schema(_SEGMENT_SCHEMA))
    )


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return chain.from_iterable(batch.to_pylist() for batch in batches)


def _flatten_turns(
    tokenizer: Broadcast,
    new_flattener: Callable[[], _SegmentBuilder],
    segment_chars: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    encoder = Encoder(tokenizer.value)
    segments = []
    buffered_chars = 0
    for (conv_id, turn_bucket), turns in groupby(
        _iter_rows(batches), itemgetter("conv_id", "stretch")
    ):
        for segment_index, first_turn in enumerate(turns):
            builder = new_flattener()
            for turn in chain([first_turn], turns):
                builder.visit_turn(turn["role"], turn["parts"])
                if builder.n_chars >= segment_chars:
                    break
            is_whole = (
                first_turn["is_alone"]
                and segment_index == 0
                and builder.n_chars < segment_chars
            )
            metadata = {
                "conv_id": conv_id,
                "position": (turn_bucket, segment_index),
                "is_whole": is_whole,
            }
            segments.append((metadata, builder))
            buffered_chars += builder.n_chars
            if buffered_chars >= ENCODE_BATCH_BYTES:
                yield _with_token_counts(encoder, segments)
                segments, buffered_chars = [], 0
    yield _with_token_counts(encoder, segments)


def _with_token_counts(
    encoder: Encoder, segments: list[tuple[dict, _SegmentBuilder]]
) -> pa.RecordBatch:
    texts = [builder.between_markers for _, builder in segments]
    bounds, _ = encoder.encode(pa.array(chain.from_iterable(texts), pa.large_string()))
    counts = np.diff(bounds[lengths_to_bounds(list(map(len, texts)))]).tolist()
    rows = [
        metadata | builder.row(count)
        for (metadata, builder), count in zip(segments, counts)
    ]
    return pa.RecordBatch.from_pylist(rows, _SEGMENT_SCHEMA)


def audit_conversations(formatted_df: DataFrame) -> DataFrame:
    """Parse formatted segments and checksum each conversation for comparison with its source.

    ``turns_sha256`` covers each turn's role and content, each followed by a newline.
    ``loss_sha256`` and ``loss_chars`` cover the unescaped text under the loss mask. Single-segment
    conversations are hashed before the shuffle. Hashing is sequential, so the segments of a split
    conversation are streamed through one task in order.
    """
    return (
        map_batches(
            formatted_df,
            _audit_single_segments,
            from_arrow_schema(_PARTIAL_AUDIT_SCHEMA),
        )
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "segment.position")
        .transform(
            map_batches, _audit_remaining_segments, from_arrow_schema(_SUMMARY_SCHEMA)
        )
    )


def _audit_single_segments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def audit_row(row: dict) -> dict:
        payload = (
            {"summary": _summarize_conversation(row["conv_id"], [row])}
            if row["is_whole"]
            else {"segment": row}
        )
        return {"conv_id": row["conv_id"], **payload}

    for batch in batches:
        yield pa.RecordBatch.from_pylist(
            list(map(audit_row, batch.to_pylist())), _PARTIAL_AUDIT_SCHEMA
        )


def _audit_remaining_segments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def iter_summaries() -> Iterator[dict]:
        for conv_id, rows in groupby(_iter_rows(batches), itemgetter("conv_id")):
            first_row = next(rows)
            segments = map(itemgetter("segment"), chain([first_row], rows))
            yield first_row["summary"] or _summarize_conversation(conv_id, segments)

    for summaries in batched(iter_summaries(), 10_000):
        yield pa.RecordBatch.from_pylist(list(summaries), _SUMMARY_SCHEMA)


def _summarize_conversation(conv_id: int | None, segments: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    totals = Counter()
    for segment in segments:
        text, turns = segment["text"], parse_turns(segment["text"])
        turns_hash.update(
            "".join(f"{role}\n{content}\n" for role, content in turns).encode()
        )
        loss_text = "".join(
            unescape(text[s["start"] : s["end"]]) for s in segment["loss_spans"]
        )
        loss_hash.update(loss_text.encode())
        totals.update(
            n_turns=len(turns),
            loss_chars=len(loss_text),
            formatted_chars=len(text),
            n_attachments=len(segment["attachments"]),
            n_tokens=segment["n_tokens"],
        )
    digests = {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
    return {"conv_id": conv_id, **totals, **digests}
