"""Mine collocations per language: phrases whose parts rarely occur without each other.

Frequent words are ranked by count, and each text is encoded as a list of ranks. Tasks count
adjacent pairs in tiles, and Spark sums the partial counts. The frequent pairs are then ranked and
replace the words, so two adjacent ranks represent overlapping bigrams, that is, a trigram, and so
on. An n-gram is never more frequent than its parts, so pruning infrequent items shrinks the lists
at every level without losing any frequent phrase.

The top ranks are broadcast, which keeps hot keys out of the joins. The remaining ranks, if any, are
looked up with a join.
"""

from collections.abc import Callable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placeharvest import cluster
from placeharvest.llm import batches
from placeharvest.llm.language_id import UNDETERMINED
from placeharvest.llm.pair_tiles import count_pairs
from placeharvest.operators.ordering import with_position
from placeharvest.operators.skew import skew_join

# Phrases never span these characters. Each becomes a "." token that is never counted.
_PHRASE_DELIMITERS = b".,;:!?\n\v\f\r"
_TO_FULL_STOP = bytes.maketrans(_PHRASE_DELIMITERS, b"." * len(_PHRASE_DELIMITERS))
# Sentinel for a delimiter or an infrequent item in a list of ranks.
_GAP = -1
_CHUNK_BYTES = 1 << 21
_CHUNK_RANKS = 1 << 19
# Tasks process one chunk at a time, so larger batches would only waste JVM and Python memory.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": 1 << 22}


class _ItemBatch(NamedTuple):
    """The word or pair keys of ``rows``; ``offsets`` maps each key's flat ``slot`` to its row."""

    rows: pa.RecordBatch
    keys: pa.Table
    offsets: np.ndarray


_ItemReader = Callable[[Iterator[pa.RecordBatch]], Iterator[_ItemBatch]]


def mine_collocations(
    docs: DataFrame,
    min_count: int = 30,
    longest: int = 4,
    nested_percent: int = 80,
    broadcast_ranks: int = 500_000,
) -> DataFrame:
    """Return a materialized table of frequent phrases of 2 to ``longest`` words per ``lang``.

    Text is split on spaces and tabs, with A-Z lowercased; punctuation and line breaks end a phrase.
    ``a`` is the count of a ``phrase``, overlaps included, and is at least ``min_count``. ``n`` is
    the language's total word count. ``score`` is the minimum Dice coefficient, in integer
    millionths, over all two-way splits of the phrase, and ``l`` and ``r`` are the counts of that
    split's parts. Ties go to the first split. A phrase is dropped if a single longer phrase
    accounts for at least ``nested_percent`` of its occurrences.

    A null language becomes ``und``, a null text has no words, and duplicate rows are all counted.
    """
    if longest < 2:
        raise ValueError("a phrase has at least two words")
    spark = docs.sparkSession
    cluster.ship_package(spark)
    lang = F.coalesce(F.col("lang").cast("string"), F.lit(UNDETERMINED)).alias("lang")
    df = docs.select(lang, batches.sanitize_text())
    reader = _words
    with cluster.stepwise(spark), cluster.settings(spark, _SMALL_BATCH_CONF):
        word_counts = df.mapInArrow(_count_words, "lang string, word string, a bigint")
        word_counts = cluster.stash(
            word_counts.groupBy("lang", "word").agg(F.sum("a").alias("a"))
        )
        levels = [_rank_by_frequency(word_counts, min_count)]
        while len(levels) < longest:
            df, reader = (
                _encode_as_ranks(df, reader, levels[-1].drop("a"), broadcast_ranks),
                _pairs,
            )
            pair_counts = df.select("ranks").mapInArrow(
                _count_pair_tiles, "left long, right long, a long"
            )
            pair_counts = pair_counts.groupBy("left", "right").agg(
                F.sum("a").alias("a")
            )
            levels.append(_rank_by_frequency(pair_counts, min_count))
        phrases = reduce(
            DataFrame.union, _decode_non_nested_phrases(levels, nested_percent)
        )
        lang_totals = word_counts.groupBy("lang").agg(F.sum("a").alias("n"))
        return cluster.keep(_score_phrases(skew_join(phrases, lang_totals, ["lang"])))


def top_collocations(phrases: DataFrame, top: int = 2000) -> DataFrame:
    """Return the ``top`` phrases per language, with a ``rank`` by score, then count, then text."""
    with_sort_keys = phrases.withColumns({"_score": -F.col("score"), "_a": -F.col("a")})
    ranked = with_position(with_sort_keys, ["lang"], ["_score", "_a", "phrase"])
    rank = F.col("position").alias("rank")
    return ranked.filter(F.col("position") <= top).select(
        "lang", rank, *phrases.columns[1:]
    )


def _words(partition: Iterator[pa.RecordBatch]) -> Iterator[_ItemBatch]:
    for batch in partition:
        for row_slice in batches.chunk_by_bytes(batch["text"], _CHUNK_BYTES):
            rows = batch[row_slice]
            texts = (text + b"." for text in rows["text"].cast(pa.binary()).to_pylist())
            normalized = [
                text.translate(_TO_FULL_STOP).replace(b".", b" . ") for text in texts
            ]
            words, offsets = batches.tokenize_whitespace(
                pa.array(normalized, pa.binary()).view(pa.string())
            )
            slots = np.flatnonzero(
                pc.not_equal(words, ".").to_numpy(zero_copy_only=False)
            )
            lang = rows["lang"].take(batches.offsets_to_row_indices(offsets)[slots])
            keys = {
                "lang": lang,
                "word": words.take(slots).cast(lang.type),
                "slot": slots,
            }
            yield _ItemBatch(rows, pa.table(keys), offsets)


def _pairs(partition: Iterator[pa.RecordBatch]) -> Iterator[_ItemBatch]:
    """Yield batches of adjacent rank pairs. Every list ends with a gap, so no pair spans rows."""
    for batch in partition:
        lengths = batch["ranks"].value_lengths().to_numpy()
        for row_slice in batches.slice_by_size(lengths, _CHUNK_RANKS):
            ranks = batch["ranks"][row_slice].flatten().to_numpy()
            slots = np.flatnonzero((ranks[:-1] != _GAP) & (ranks[1:] != _GAP))
            keys = {"left": ranks[slots], "right": ranks[slots + 1], "slot": slots}
            yield _ItemBatch(
                batch[row_slice],
                pa.table(keys),
                batches.sizes_to_offsets(lengths[row_slice]),
            )


def _count_words(partition: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, keys, _ in _words(partition):
        counts = keys.group_by(["lang", "word"], use_threads=False).aggregate(
            [([], "count_all")]
        )
        yield from counts.rename_columns({"count_all": "a"}).to_batches()


def _count_pair_tiles(partition: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, keys, _ in _pairs(partition):
        for counts in count_pairs(keys["left"].to_numpy(), keys["right"].to_numpy()):
            yield pa.record_batch(list(counts), ["left", "right", "a"])


def _rank_by_frequency(counts: DataFrame, min_count: int) -> DataFrame:
    """Materialize the frequent keys with a zero-based ``rank`` by descending count."""
    frequent = counts.filter(F.col("a") >= min_count).withColumn("falling", -F.col("a"))
    ranked = with_position(frequent, [], ["falling", *counts.columns[:-1]])
    return cluster.stash(
        ranked.select(*counts.columns, (F.col("position") - 1).alias("rank"))
    )


def _encode_as_ranks(
    df: DataFrame, reader: _ItemReader, vocab: DataFrame, n_broadcast: int
) -> DataFrame:
    """Encode the items that ``reader`` extracts from each row as ``ranks`` and materialize them."""
    key_schema = vocab.drop("rank").schema
    broadcast_vocab = batches.broadcast_model(
        df.sparkSession, vocab.filter(F.col("rank") < n_broadcast).toArrow()
    )

    def emit_lookup_keys(
        partition: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk, keys, offsets in reader(partition):
            unmatched = keys.join(
                broadcast_vocab.value,
                key_schema.names,
                join_type="left anti",
                use_threads=False,
            )
            slots = unmatched["slot"].to_numpy()
            row_indices = batches.offsets_to_row_indices(offsets)[slots]
            locations = {
                "row_id": chunk["row_id"].take(row_indices),
                "place": slots - offsets[row_indices],
            }
            yield from pa.table(
                locations | {name: unmatched[name] for name in key_schema.names}
            ).to_batches()

    def encode_partition(
        partition: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk, keys, offsets in reader(partition):
            ranks = np.full(offsets[-1], _GAP)
            matched = keys.join(
                broadcast_vocab.value,
                key_schema.names,
                join_type="inner",
                use_threads=False,
            )
            ranks[matched["slot"].to_numpy()] = matched["rank"].to_numpy()
            if "answers" in chunk.column_names:
                row_indices = chunk["answers"].value_parent_indices().to_numpy()
                positions, tail_ranks = (
                    field.to_numpy() for field in chunk["answers"].flatten().flatten()
                )
                ranks[offsets[row_indices] + positions] = tail_ranks
            yield pa.record_batch([_drop_singleton_runs(ranks, offsets)], ["ranks"])

    tail_vocab = vocab.filter(F.col("rank") >= n_broadcast)
    if not tail_vocab.isEmpty():
        if "row_id" not in df.columns:
            df = _materialize_with_row_ids(df)
        lookup_keys = df.mapInArrow(
            emit_lookup_keys, f"row_id bigint, place bigint, {key_schema.toDDL()}"
        )
        matches_by_row = lookup_keys.join(tail_vocab, key_schema.names).groupBy(
            "row_id"
        )
        lookup_results = matches_by_row.agg(
            F.collect_list(F.struct("place", "rank")).alias("answers")
        )
        df = df.join(cluster.stash(lookup_results), "row_id", "left")
    encoded = _materialize_with_row_ids(
        df.mapInArrow(encode_partition, "ranks array<bigint>")
    )
    broadcast_vocab.destroy()
    return encoded


def _materialize_with_row_ids(df: DataFrame) -> DataFrame:
    return cluster.stash(df.withColumn("row_id", F.monotonically_increasing_id()))


def _drop_singleton_runs(ranks: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Keep each row's runs of two or more ranks, each followed by one gap, and drop empty rows."""
    is_rank = ranks != _GAP
    in_run = is_rank & (np.roll(is_rank, 1) | np.roll(is_rank, -1))
    keep_mask = in_run | np.roll(in_run, 1)
    new_offsets = np.unique(batches.sizes_to_offsets(keep_mask)[offsets])
    return pa.ListArray.from_arrays(new_offsets, ranks[keep_mask])


def _decode_non_nested_phrases(
    levels: list[DataFrame], nested_percent: int
) -> Iterator[DataFrame]:
    """Decode each level's non-nested phrases into words, with the counts of their parts.

    ``heads`` holds the count of each prefix of a phrase, and ``tails`` the count of each suffix.
    """
    decoded = levels[0].selectExpr(
        "rank", "struct(lang, array(word) words, array(a) heads, array(a) tails) phrase"
    )
    for level, next_level in zip(levels[1:], [*levels[2:], levels[-1].limit(0)]):
        with_prefix = skew_join(level, decoded.toDF("left", "opening"), ["left"])
        phrases = cluster.stash(
            skew_join(
                with_prefix, decoded.toDF("right", "closing"), ["right"]
            ).selectExpr(
                "rank",
                "a",
                "opening.lang",
                "array_prepend(closing.words, opening.words[0]) words",
                "array_append(opening.heads, a) heads",
                "array_prepend(closing.tails, a) tails",
            )
        )
        decoded = phrases.select("rank", F.struct("lang", "words", "heads", "tails"))
        # Checking the next level is enough: extending a phrase further can't increase its count.
        extensions = next_level.select(
            F.explode(F.array("left", "right")).alias("rank"), "a"
        )
        nested_counts = extensions.groupBy("rank").agg(
            F.max(_widen_count(F.col("a"))).alias("nested")
        )
        is_nested = 100 * F.col("nested") >= nested_percent * _widen_count(F.col("a"))
        yield phrases.join(nested_counts, "rank", "left").filter(
            ~is_nested.eqNullSafe(True)
        )


def _score_phrases(phrases: DataFrame) -> DataFrame:
    def score_split(position: Column) -> Column:
        left_count = F.get("heads", position - 1)
        right_count = F.get("tails", position)
        score = F.call_function(
            "div",
            2_000_000 * _widen_count(F.col("a")),
            _widen_count(left_count) + right_count,
        )
        return F.struct(
            score.alias("score"),
            position,
            left_count.alias("l"),
            right_count.alias("r"),
        )

    weakest_split = F.array_min(
        F.transform(F.sequence(F.lit(1), F.size("words") - 1), score_split)
    )
    return phrases.withColumn("cut", weakest_split).select(
        "lang",
        F.array_join("words", " ").alias("phrase"),
        "a",
        "cut.l",
        "cut.r",
        "n",
        "cut.score",
    )


def _widen_count(count: Column) -> Column:
    """Cast a count to decimal so that its products can exceed 64 bits without overflow."""
    return count.cast("decimal(20, 0)")
