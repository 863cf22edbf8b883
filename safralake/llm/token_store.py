"""On-disk token id store: one zstandard frame per document, with a shared dictionary and an index.

Short documents compress poorly on their own, while block compression requires decompressing a
whole block to read one document. A dictionary trained on the corpus gives small frames that can
each be read with a single seek.

A store is a directory containing ``shards/*.tok``, a ``dictionary`` table and a ``manifest`` table
with one row per shard. The manifest is written last. Shard layout (all numbers little-endian):

- header: magic bytes, bytes per id (2 or 4) and the SHA-256 of the dictionary;
- frames: one per document, containing its unsigned token ids and a checksum;
- index: each document's id, id presence flag, token count, frame offset and frame size;
- trailer: the index offset and the document count.
"""

import hashlib
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, exists, left, lit, xxhash64

from safralake.llm.batches import (
    rebatch_by_size,
    lengths_to_bounds,
    to_list_array,
    find_run_bounds,
)
from safralake.llm.corpus import checkpoint, hash_sample, map_batches, sanitize_text
from safralake.llm.tokenizing import (
    ENCODE_BATCH_BYTES,
    Encoder,
    ids_crc32,
    broadcast_tokenizer,
)
from safralake.sources.task_files import require_empty_dir, create_file, open_file
from safralake.operators.ordering import with_running_totals
from safralake.storage import get_qualified_path

_MAGIC = b"TOKZSTD1"
_HEADER_FORMAT = "<8sB32s"
_TRAILER_FORMAT = "<QQ"
_INDEX_DTYPE = np.dtype(
    [
        ("doc_id", "<i8"),
        ("has_id", "?"),
        ("n_tokens", "<u4"),
        ("offset", "<u8"),
        ("size", "<u4"),
    ]
)
_SHARD_SCHEMA = (
    "shard string, first_doc_id long, last_doc_id long, n_docs long, n_tokens long"
)
_DOCUMENT_SCHEMA = (
    "doc_id long, start long, n_tokens long, ids_crc32 long, stored_bytes long"
)
_SAMPLE_CHARS = 2048
_TOKENS_PER_BATCH = 1 << 21


@dataclass(frozen=True)
class _Codec:
    id_bytes: int
    dictionary: bytes

    @property
    def id_type(self) -> str:
        return f"<u{self.id_bytes}"

    @property
    def header(self) -> bytes:
        return struct.pack(
            _HEADER_FORMAT,
            _MAGIC,
            self.id_bytes,
            hashlib.sha256(self.dictionary).digest(),
        )


def write_token_store(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str | None = None,
    end_id: int = 0,
    dictionary_bytes: int = 64 << 10,
    sample_documents: int = 2000,
    shard_bytes: int = 256 << 20,
) -> None:
    """Tokenize each text, append ``end_id`` and write the ids in ascending ``doc_id`` order.

    Each text is encoded in full into a single frame, regardless of its length.
    The dictionary is trained on the first 2,048 characters of at most ``sample_documents`` texts,
    and is empty if there is too little training data. Every row is written; null or empty text is
    stored as just ``end_id``. Null ids sort first, and duplicate ids are ordered by text hash.
    ``folder`` must be empty or not exist.
    """
    spark = docs.sparkSession
    folder = require_empty_dir(spark, folder)
    tokenizer = broadcast_tokenizer(spark, tokenizer_path)
    texts = docs.select(col("doc_id").cast("long"), sanitize_text())
    truncated_texts = texts.withColumn("text", left("text", lit(_SAMPLE_CHARS)))
    sample = (
        hash_sample(truncated_texts, "doc_id", sample_documents)
        .toArrow()["text"]
        .combine_chunks()
    )
    codec = _train_codec(Encoder(tokenizer.value), sample, end_id, dictionary_bytes)

    sort_keys = ["doc_id", xxhash64("text")]
    write_fn = partial(_write_shards, folder, tokenizer, codec, end_id, shard_bytes)
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    shards = checkpoint(map_batches(sorted_texts, write_fn, _SHARD_SCHEMA))
    spark.range(0, 1, 1, 1).select(
        lit(codec.id_bytes).alias("id_bytes"), lit(codec.dictionary).alias("dictionary")
    ).write.parquet(f"{folder}/dictionary")
    with_running_totals(shards, [], ["shard"], ["n_tokens"]).select(
        *shards.columns, col("n_tokens_before").alias("start")
    ).write.parquet(f"{folder}/manifest")


def _train_codec(
    encoder: Encoder, sample: pa.Array, end_id: int, dictionary_bytes: int
) -> _Codec:
    base_codec = _Codec(2 if max(encoder.largest_id, end_id) < 1 << 16 else 4, b"")
    bounds, ids = encoder.encode_documents(sample, end_id)
    training_data = [
        ids[start:stop].astype(base_codec.id_type).tobytes()
        for start, stop in pairwise(bounds)
    ]
    try:
        dictionary = zstandard.train_dictionary(
            dictionary_bytes, training_data, k=256, d=6
        )
    except zstandard.ZstdError:
        return base_codec
    return _Codec(base_codec.id_bytes, dictionary.as_bytes())


def _encode_frames(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, codec: _Codec, end_id: int
) -> Iterator[tuple[int | None, int, bytes]]:
    compressor = zstandard.ZstdCompressor(
        dict_data=zstandard.ZstdCompressionDict(codec.dictionary),
        write_checksum=True,
        write_dict_id=False,
    )
    for batch in rebatch_by_size(batches, ENCODE_BATCH_BYTES):
        bounds, ids = encoder.encode_documents(batch["text"], end_id)
        ids = ids.astype(codec.id_type)
        for doc_id, (start, stop) in zip(
            batch["doc_id"].to_pylist(), pairwise(bounds.tolist())
        ):
            yield doc_id, stop - start, compressor.compress(ids[start:stop].tobytes())


def _write_shards(
    folder: str,
    tokenizer: Broadcast,
    codec: _Codec,
    end_id: int,
    shard_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    frames = _encode_frames(batches, Encoder(tokenizer.value), codec, end_id)
    for shard_number, first_frame in enumerate(frames):
        filename = f"{TaskContext.get().partitionId():08d}-{shard_number:06d}.tok"
        entries = bytearray()
        with create_file(f"{folder}/shards", filename) as shard:
            offset = shard.write(codec.header)
            for doc_id, n_tokens, frame in chain([first_frame], frames):
                entry = (doc_id or 0, doc_id is not None, n_tokens, offset, len(frame))
                entries += np.array(entry, _INDEX_DTYPE).tobytes()
                offset += shard.write(frame)
                if offset + len(entries) >= shard_bytes:
                    break
            index = np.frombuffer(entries, _INDEX_DTYPE)
            shard.write(entries + struct.pack(_TRAILER_FORMAT, offset, len(index)))
        doc_id_range = pc.min_max(index["doc_id"][index["has_id"]])
        yield pa.record_batch(
            {
                "shard": [filename],
                "first_doc_id": [doc_id_range["min"]],
                "last_doc_id": [doc_id_range["max"]],
                "n_docs": [len(index)],
                "n_tokens": [int(index["n_tokens"].sum())],
            }
        )


def read_token_store(
    spark: SparkSession,
    folder: str,
    doc_ids: list[int] | None = None,
    with_ids: bool = True,
) -> DataFrame:
    """Read all documents from a store, or seek directly to those listed in ``doc_ids``.

    Each row has ``doc_id``, ``start`` (the total token count of all preceding documents),
    ``n_tokens``, ``ids_crc32`` (over little-endian 32-bit ids), ``stored_bytes`` and, if
    ``with_ids`` is set, ``ids``. The read fails on a corrupt frame or on a shard that was written
    with a different dictionary.
    """
    folder = get_qualified_path(spark, folder)
    codec_row = spark.read.parquet(f"{folder}/dictionary").first()
    codec = _Codec(codec_row.id_bytes, bytes(codec_row.dictionary))
    shards = spark.read.parquet(f"{folder}/manifest")
    if doc_ids is not None:
        requested_ids = lit(list(doc_ids)).cast("array<long>")
        min_id = col("first_doc_id")
        max_id = col("last_doc_id")
        shards = shards.filter(
            exists(requested_ids, lambda doc_id: doc_id.between(min_id, max_id))
        )
    read_fn = partial(_read_shards, folder, codec, doc_ids, with_ids)
    schema = f"{_DOCUMENT_SCHEMA}, ids array<int>" if with_ids else _DOCUMENT_SCHEMA
    return map_batches(
        shards.repartitionByRange(max(shards.count(), 1), "shard"), read_fn, schema
    )


def _read_shards(
    folder: str,
    codec: _Codec,
    doc_ids: list[int] | None,
    with_ids: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for row in chain.from_iterable(batch.to_pylist() for batch in batches):
        with open_file(f"{folder}/shards/{row['shard']}") as shard:
            if shard.read_at(len(codec.header), 0) != codec.header:
                raise ValueError(
                    f"{row['shard']} was not written with this store's dictionary"
                )
            index = _read_index(shard)
            token_offsets = row["start"] + lengths_to_bounds(index["n_tokens"])[:-1]
            if doc_ids is not None:
                is_requested = index["has_id"] & np.isin(index["doc_id"], doc_ids)
                index, token_offsets = index[is_requested], token_offsets[is_requested]
            for start, stop in pairwise(
                find_run_bounds(token_offsets // _TOKENS_PER_BATCH)
            ):
                documents = _decode_frames(
                    shard, codec, index[start:stop], token_offsets[start:stop]
                )
                yield documents if with_ids else documents.drop_columns("ids")


def _read_index(shard: pa.NativeFile) -> np.ndarray:
    trailer_size = struct.calcsize(_TRAILER_FORMAT)
    offset, n_docs = struct.unpack(
        _TRAILER_FORMAT, shard.read_at(trailer_size, shard.size() - trailer_size)
    )
    return np.frombuffer(
        shard.read_at(n_docs * _INDEX_DTYPE.itemsize, offset), _INDEX_DTYPE
    )


def _decode_frames(
    shard: pa.NativeFile, codec: _Codec, index: np.ndarray, token_offsets: np.ndarray
) -> pa.RecordBatch:
    decompress = zstandard.ZstdDecompressor(
        zstandard.ZstdCompressionDict(codec.dictionary)
    ).decompress
    sizes, id_arrays = index["size"].astype(np.int64), []
    # Fetch contiguous frames with a single read.
    skipped_bytes = index["offset"].astype(np.int64) - lengths_to_bounds(sizes)[:-1]
    for start, stop in pairwise(find_run_bounds(skipped_bytes)):
        bounds = lengths_to_bounds(sizes[start:stop]).tolist()
        frames = shard.read_at(bounds[-1], int(index["offset"][start]))
        id_arrays += [
            np.frombuffer(decompress(frames[a:b]), codec.id_type)
            for a, b in pairwise(bounds)
        ]
    n_tokens = np.array([len(ids) for ids in id_arrays], np.int64)
    return pa.record_batch(
        {
            "doc_id": pa.array(index["doc_id"].copy(), mask=~index["has_id"]),
            "start": token_offsets,
            "n_tokens": n_tokens,
            "ids_crc32": [ids_crc32(ids) for ids in id_arrays],
            "stored_bytes": sizes,
            "ids": to_list_array(
                lengths_to_bounds(n_tokens), np.concatenate(id_arrays).astype(np.int32)
            ),
        }
    )
