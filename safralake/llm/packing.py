"""Pack documents into training sequences, with lower bounds that certify the packing's quality.

Pieces are distributed across partitions of bounded size, and each partition is packed by best-fit
decreasing. Dual feasible functions (Fekete and Schepers, 2001) then give a lower bound on the
number of sequences a partition needs. A partition that meets its bound is certified optimal and
left unchanged. Partitions with an optimality gap go through exchange rounds: full sequences are
kept, and the rest are repartitioned and repacked until the sequence count stops improving.
"""

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from functools import partial, reduce
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from safralake.llm.batches import (
    rebatch_by_size,
    lengths_to_bounds,
    expand_lengths,
    to_list_array,
    get_binary_buffers,
)
from safralake.llm.corpus import checkpoint, map_batches, sanitize_text
from safralake.llm.tokenizing import (
    ENCODE_BATCH_BYTES,
    Encoder,
    ids_crc32,
    broadcast_tokenizer,
)
from safralake.operators.ordering import with_running_totals
from safralake.storage import make_unique_path

_PIECE_SCHEMA = (
    "doc_id long, piece int, start long, length long, ids_crc32 long, id_bytes binary"
)
_PLACEMENT_SCHEMA = (
    "item long, rank long, length long, partition long, sequence_id long, offset long, "
    "is_open boolean"
)
_DUAL_FEASIBLE_PARAMS = range(1, 17)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = 2048,
    end_id: int = 0,
    partition_pieces: int = 50_000,
    exchanges: int | None = None,
) -> DataFrame:
    """Tokenize documents and pack them into sequences of at most ``capacity`` tokens.

    Each document is encoded as its token ids followed by ``end_id``, so a null or empty text is one
    token. Only documents longer than ``capacity`` are split; every piece but the first is then
    full length. All rows are packed, including those with null or duplicate ids. The result does
    not depend on the input partitioning.

    Returns one row per piece with ``doc_id``, ``piece``, ``start`` (within the document),
    ``length``, ``ids_crc32``, ``sequence_id``, ``offset`` (within the sequence), ``certified``
    (see :func:`pack_items`) and ``ids``.
    """
    spark = docs.sparkSession
    staging_path = make_unique_path(docs.sparkSession, "pieces")
    split_fn = partial(
        _split_into_pieces, broadcast_tokenizer(spark, tokenizer_path), capacity, end_id
    )
    pieces = map_batches(
        docs.select(col("doc_id").cast("long"), sanitize_text()),
        split_fn,
        _PIECE_SCHEMA,
    )
    # Token ids are stored and shuffled as bytes. Steps that need only lengths skip that column.
    pieces.withColumn("item", monotonically_increasing_id()).write.parquet(staging_path)
    pieces = spark.read.parquet(staging_path)
    items = pieces.select(
        "item", "length", xxhash64("doc_id", "piece", "ids_crc32").alias("lot")
    )
    placements = pack_items(items, capacity, partition_pieces, exchanges)
    ids = arrow_udf(_unpack_ids, "array<int>")("id_bytes", "length").alias("ids")
    return pieces.join(placements, "item").select(
        "doc_id", "piece", "start", "length", "ids_crc32", *placements.columns[1:], ids
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return the ``ids`` of each ``sequence_id``, with its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .selectExpr(
            "sequence_id",
            "flatten(pieces.ids) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


def pack_items(
    items: DataFrame, capacity: int, partition_items: int, exchanges: int | None = None
) -> DataFrame:
    """Bin-pack each unique ``item`` by ``length``, assigning a ``sequence_id`` and ``offset``.

    Items are distributed round-robin across partitions, ordered by ``lot``. A sequence is
    ``certified`` if it is full or its partition meets the lower bound. Exchange rounds continue
    until a round saves no sequences, fewer than two partitions have an optimality gap, or the
    optional ``exchanges`` limit is reached. A task holds at most about twice ``partition_items``
    lengths, regardless of the number of rounds.
    """
    ranked = with_running_totals(
        items.withColumn("one", lit(1)), [], ["lot", "item"], ["one"]
    )
    partition_expr = (
        f"one_before % ((one_total - 1) DIV {partition_items} + 1) AS partition"
    )
    pending = ranked.selectExpr("item", "length", "one_before AS rank", partition_expr)
    finalized, prev_open_sequences = [], None
    for iteration in count():
        placements = checkpoint(
            pending.groupBy("partition").applyInArrow(
                lambda partition: _pack_partition(partition, capacity),
                _PLACEMENT_SCHEMA,
            )
        )
        finalized.append(placements.filter("NOT is_open"))
        pending = placements.filter("is_open")
        n_sequences, n_open_sequences, n_open_items, n_open_partitions = (
            placements.selectExpr(
                "count_if(offset = 0)",
                "count_if(is_open AND offset = 0)",
                "count_if(is_open)",
                "count(DISTINCT if(is_open, partition, NULL))",
            ).first()
        )
        if (
            n_open_partitions < 2
            or n_sequences == prev_open_sequences
            or iteration == exchanges
        ):
            break
        n_partitions = (n_open_items - 1) // (2 * partition_items) + 1
        prev_open_sequences = n_open_sequences
        shuffle_key = xxhash64("sequence_id", lit(iteration))
        pending = pending.withColumn("partition", pmod(shuffle_key, lit(n_partitions)))
    return reduce(DataFrame.unionByName, finalized, pending).selectExpr(
        "item", "sequence_id", "offset", "NOT is_open AS certified"
    )


def sequence_count_lower_bound(pieces: DataFrame, capacity: int = 2048) -> int:
    """Return a lower bound on the number of sequences needed to pack all pieces."""
    counts = np.zeros(capacity + 1, np.int64)
    for length, n_pieces in pieces.groupBy("length").count().collect():
        counts[length] = n_pieces
    return bin_count_lower_bound(counts)


def bin_count_lower_bound(counts: np.ndarray) -> int:
    """Return a lower bound on the bins needed for ``counts[n]`` items of each length ``n``.

    The bin capacity is ``len(counts) - 1``. A dual feasible function maps lengths so that any items
    that fit in a bin still fit, so the mapped total also gives a lower bound. This tries every
    threshold function (short items map to zero, their complements to a full bin), both alone and
    composed with step functions that round lengths down.
    """
    capacity = len(counts) - 1
    lengths = np.flatnonzero(counts)
    counts = counts[lengths]
    thresholds = np.append(lengths[2 * lengths <= capacity], 0)[:, None]
    mapped = np.where(
        lengths > capacity - thresholds,
        capacity,
        np.where(lengths < thresholds, 0, lengths),
    )
    sizes = np.arange(capacity + 1)
    dff_tables = [sizes]
    for k in _DUAL_FEASIBLE_PARAMS:
        steps, remainder = np.divmod(sizes * (k + 1), capacity)
        dff_tables.append(np.where(remainder == 0, sizes * k, steps * capacity))
    return max(
        int(-(-(dff[mapped] @ counts).max() // dff[capacity])) for dff in dff_tables
    )


def pack_best_fit(lengths: list[int], capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Place each item, in order, into the fullest bin with enough free space.

    Returns each item's bin id (the index of the bin's first item) and its offset within the bin.
    """
    free_spaces = []
    bins_by_free_space = defaultdict(list)
    bin_ids = []
    offsets = []
    for item, length in enumerate(lengths):
        idx = bisect_left(free_spaces, length)
        if idx == len(free_spaces):
            free_space, bin_id = capacity, item
        else:
            free_space = free_spaces[idx]
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                del free_spaces[idx]
        bin_ids.append(bin_id)
        offsets.append(capacity - free_space)
        if not bins_by_free_space[free_space - length]:
            insort(free_spaces, free_space - length)
        bins_by_free_space[free_space - length].append(bin_id)
    return np.array(bin_ids, np.int64), np.array(offsets, np.int64)


def _pack_partition(partition: pa.Table, capacity: int) -> pa.Table:
    partition = partition.sort_by([("length", "descending"), ("rank", "ascending")])
    columns = {name: partition[name].to_numpy() for name in partition.column_names}
    lengths = columns["length"]
    prev_sequence_ids = columns.get("sequence_id")
    bin_ids, offsets = pack_best_fit(lengths.tolist(), capacity)
    if prev_sequence_ids is None or len(np.unique(bin_ids)) <= len(
        np.unique(prev_sequence_ids)
    ):
        # Use the first item's rank as the sequence id, since it is unique across sequences.
        columns |= {"sequence_id": columns["rank"][bin_ids], "offset": offsets}
    sequence_ids, sequence_idx = np.unique(columns["sequence_id"], return_inverse=True)
    has_gap = len(sequence_ids) > bin_count_lower_bound(
        np.bincount(lengths, minlength=capacity + 1)
    )
    has_free_space = np.bincount(sequence_idx, lengths)[sequence_idx] < capacity
    return pa.table(columns | {"is_open": has_free_space & has_gap})


def _split_into_pieces(
    tokenizer: Broadcast, capacity: int, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoder = Encoder(tokenizer.value)
    id_dtype = np.min_scalar_type(max(encoder.largest_id, end_id)).newbyteorder("<")
    for batch in rebatch_by_size(batches, ENCODE_BATCH_BYTES):
        bounds, ids = encoder.encode_documents(batch["text"], end_id)
        n_tokens = np.diff(bounds)
        n_pieces = -(-n_tokens // capacity)
        doc_idx, piece_idx = expand_lengths(n_pieces)
        end = n_tokens[doc_idx] - (n_pieces[doc_idx] - 1 - piece_idx) * capacity
        start = np.maximum(end - capacity, 0)
        ids_per_piece = [
            ids[a:b] for a, b in pairwise(lengths_to_bounds(end - start).tolist())
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_idx),
                "piece": piece_idx.astype(np.int32),
                "start": start,
                "length": end - start,
                "ids_crc32": list(map(ids_crc32, ids_per_piece)),
                "id_bytes": [
                    token_ids.astype(id_dtype).tobytes() for token_ids in ids_per_piece
                ],
            }
        )


def _unpack_ids(id_bytes: pa.Array, lengths: pa.Array) -> pa.Array:
    data = get_binary_buffers(id_bytes)[1]
    bounds = lengths_to_bounds(lengths.to_numpy())
    return to_list_array(
        bounds, data.view(f"<u{len(data) // bounds[-1]}").astype(np.int32)
    )
