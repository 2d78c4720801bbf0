"""Pack documents into fixed-capacity training sequences, splitting only oversized documents.

Pieces are sorted by length and assigned round-robin to shards of bounded size, so all shards have
the same length distribution. Each shard is packed by best fit and then by bin completion. The
least-filled sequences of all shards are pooled and repacked until they fit in a single shard.
Packing uses only the lengths, so token ids are not shuffled during these passes.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placeharvest import cluster
from placeharvest.llm import batches, bin_completion
from placeharvest.llm.documents import unique_column_name
from placeharvest.llm.word_encoder import ID_BYTES, WordEncoder, pack_ids
from placeharvest.operators.ordering import with_position

_CHUNK_BYTES = 1 << 21
# Maximum fraction of a shard's pieces to repack, which keeps the pass count low at any scale.
_POOLED_FRACTION = 1 / 8
_PLACEMENT_COLUMNS = (
    "serial",
    "position",
    "length",
    "sequence_id",
    "offset",
    "is_pooled",
)


def tokenize_and_split(
    docs: DataFrame, encoder: WordEncoder, end_id: int, capacity: int = 4096
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split into pieces of at most ``capacity`` tokens.

    Each row has ``doc_id``, the zero-based ``piece`` index, its ``start`` token offset in the
    document, its ``length``, and ``token_ids`` as little-endian unsigned 32-bit integers.
    A null or empty text yields one piece containing only ``end_id``. Rows are not deduplicated.
    """
    encoder_bc = batches.broadcast_model(docs.sparkSession, encoder)
    end_bytes = pack_ids([end_id])

    def encode_and_split(texts: pa.Array) -> list[list]:
        return [
            [
                _split_into_chunks(ids + end_bytes, capacity * ID_BYTES)
                for ids in encoder_bc.value.encode(texts)
            ]
        ]

    texts = docs.select("doc_id", "text")
    encoded = batches.add_computed_columns(
        texts, encode_and_split, "pieces array<binary>", chunk_bytes=_CHUNK_BYTES
    )
    return encoded.select(
        "doc_id", F.posexplode("pieces").alias("piece", "token_ids")
    ).select(
        "doc_id",
        "piece",
        (F.col("piece").cast("bigint") * capacity).alias("start"),
        F.expr(f"length(token_ids) div {ID_BYTES}").alias("length"),
        "token_ids",
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 4096,
    tiebreak_cols: Sequence[str] = ("doc_id", "piece"),
    shard_pieces: int = 4096,
    steps_per_piece: int = 100,
) -> DataFrame:
    """Assign each row a ``sequence_id`` and the ``offset`` of its ``length`` tokens in that sequence.

    A shard's packing is never worse than best fit, and is optimal if the search finishes within
    ``steps_per_piece``. Pieces of equal length are ordered by ``tiebreak_cols``, so the result does
    not depend on the partitioning. Duplicate rows are placed separately. A row whose length is
    null, below 1 or above ``capacity`` gets nulls.
    """
    row_id_col = unique_column_name(pieces, "_serial")
    placement_col = unique_column_name(pieces, "_place")
    staged_df = cluster.stash(
        pieces.withColumn(row_id_col, F.monotonically_increasing_id())
    )
    lengths = staged_df.filter(F.col("length").between(1, capacity)).select(
        F.col("length").cast("bigint"),
        F.struct(*tiebreak_cols).alias("ties"),
        F.col(row_id_col).alias("serial"),
    )
    packed = reduce(
        DataFrame.union,
        _run_packing_passes(lengths, capacity, shard_pieces, steps_per_piece),
    )
    placements = packed.select("serial", F.struct("sequence_id", "offset")).toDF(
        row_id_col, placement_col
    )
    new_cols = {name: F.col(placement_col)[name] for name in ("sequence_id", "offset")}
    return (
        staged_df.join(placements, row_id_col, "left")
        .withColumns(new_cols)
        .drop(row_id_col, placement_col)
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per ``sequence_id``, with ``length`` and ``token_ids``.

    ``segments`` records the piece boundaries, for building a per-document attention mask.
    """
    segment = F.struct("offset", "length", "doc_id", "piece")
    ids = F.expr("listagg(token_ids) WITHIN GROUP (ORDER BY `offset`)")
    return (
        packed.filter(F.col("sequence_id").isNotNull())
        .groupBy("sequence_id")
        .agg(
            F.sum("length").alias("length"),
            ids.alias("token_ids"),
            F.sort_array(F.collect_list(segment)).alias("segments"),
        )
    )


def _split_into_chunks(ids: bytes, size: int) -> list[bytes]:
    return [ids[start : start + size] for start in range(0, len(ids), size)]


def _run_packing_passes(
    lengths: DataFrame, capacity: int, shard_pieces: int, steps_per_piece: int
) -> Iterator[DataFrame]:
    """Yield the placements finalised by each packing pass."""
    cluster.ship_package(lengths.sparkSession)
    schema = ", ".join(f"{name} bigint" for name in _PLACEMENT_COLUMNS)
    # Each piece starts as its own sequence. Later passes hash-partition whole sequences.
    ranked = with_position(lengths, [], lengths.columns).drop("ties")
    pool = ranked.withColumn("sequence_id", F.col("position"))
    shard_key = F.col("position")
    n_pieces = lengths.count()
    while True:
        n_shards = max(math.ceil(n_pieces / shard_pieces), 1)
        n_tasks = min(n_shards, cluster.task_count(pool.sparkSession))
        packed = cluster.stash(
            pool.withColumn("shard", F.pmod(shard_key, n_shards).cast("int"))
            .repartitionById(n_tasks, "shard")
            .groupBy("shard")
            .applyInArrow(
                lambda shard: _pack_shard(shard, capacity, steps_per_piece), schema
            )
        )
        if n_shards == 1:
            yield packed
            return
        yield packed.filter("is_pooled = 0")
        pool = packed.filter("is_pooled = 1")
        shard_key = F.xxhash64("sequence_id")
        n_pieces = pool.count()


def _pack_shard(shard: pa.Table, capacity: int, steps_per_piece: int) -> pa.Table:
    """Pack a shard and return ``_PLACEMENT_COLUMNS``. A sequence's id is its first piece's position."""
    pieces_by_length = defaultdict(list)
    existing_bins = defaultdict(list)
    ordered = shard.select(_PLACEMENT_COLUMNS[:4]).sort_by([("position", "descending")])
    columns = [column.to_numpy().tolist() for column in ordered.columns]
    for row_id, position, length, sequence_id in zip(*columns):
        pieces_by_length[length].append((row_id, position, length))
        existing_bins[sequence_id].append(length)
    best_fit_bins = bin_completion.best_fit_decreasing(columns[2], capacity)
    incumbent = min(best_fit_bins, list(existing_bins.values()), key=len)
    bins = bin_completion.improve_packing(
        incumbent, capacity, steps_per_piece * len(shard)
    )

    rows: list[tuple] = []
    for bin_lengths in sorted(bins, key=sum):
        is_pooled = sum(bin_lengths) < capacity and len(rows) + len(
            bin_lengths
        ) <= _POOLED_FRACTION * len(shard)
        bin_pieces = [pieces_by_length[length].pop() for length in bin_lengths]
        for piece, offset in zip(bin_pieces, accumulate(bin_lengths, initial=0)):
            rows.append((*piece, bin_pieces[0][1], offset, int(is_pooled)))
    return pa.table(list(map(list, zip(*rows))), names=_PLACEMENT_COLUMNS)
