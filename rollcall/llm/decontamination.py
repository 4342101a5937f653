"""Detects exact and fuzzy copies of benchmark items in a corpus by seeding and alignment.

1. Split items into overlapping segments and count the segments' word n-grams in the corpus.
2. Select each segment's rarest n-grams as seeds: one more than edits can destroy before a copy
   falls below the passing score, plus one in every excerpt-length window. This guarantees that no
   passing copy or excerpt is missed, however often it is repeated.
3. Join the passages around seed hits to the segments on the seed n-gram, and align each pair.

Scans prefilter n-grams with a fixed-size bitmap, so very little of the corpus is shuffled and the
benchmark can be any size. The joins remove the bitmap's false positives.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollcall.llm.alignment import GAP, MATCH, MISMATCH, Alignments, align
from rollcall.llm.batches import Ragged, lengths_to_offsets, iter_batch_slices
from rollcall.llm.corpus import (
    configure_for_text,
    row_key,
    sanitized_text,
    with_row_key,
)
from rollcall.llm.words import hash_ngrams, hash_words
from rollcall.operators.relational import join_lookup, drop_nulls
from rollcall.sources.scratch import materialize

SEGMENT_WORDS = 64
# A passing alignment skips fewer passage words than its segment contains.
MARGIN_WORDS = 2 * SEGMENT_WORDS
BITMAP_BITS = 1 << 27
TEXT_BATCH_BYTES = 1 << 20
PAIRS_PER_BATCH = 256


@dataclass(frozen=True)
class ContaminationRule:
    """Thresholds for matching a benchmark item, or a segment of a long item.

    An alignment must reach ``min_share`` of an exact match's score, and at least the score of
    ``min_words`` matching words; shorter items must match in full. The default tolerates replacing
    a quarter of the words. A verbatim excerpt of ``excerpt_words`` words also matches, regardless
    of the item's length, such as a question without its answers.

    With three-word seeds and ``min_share`` of at least 0.6, the result is identical to aligning
    every segment with every document. With longer seeds or a lower share, a match must also contain
    an unchanged run of ``seed_words`` words.
    """

    seed_words: int = 3
    min_share: float = 0.6
    min_words: int = 8
    excerpt_words: int = 13

    def __post_init__(self):
        if not self.seed_words <= self.excerpt_words <= SEGMENT_WORDS // 2:
            raise ValueError(
                f"excerpt_words must lie between seed_words and {SEGMENT_WORDS // 2}"
            )

    def passing_score(self, num_words: Column) -> Column:
        share_threshold = F.ceil(F.round(self.min_share * MATCH * num_words, 6))
        return F.greatest(
            share_threshold, MATCH * F.least(num_words, F.lit(self.min_words))
        )

    def seeds_needed(self, num_words: Column) -> Column:
        n = self.seed_words
        ngrams_per_point = max(n / (MATCH + MISMATCH), (n - 1) / GAP, 1 / MATCH)
        max_penalty = MATCH * num_words - self.passing_score(num_words)
        return F.floor(F.round(max_penalty * ngrams_per_point, 6)) + 1


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Return one row per matching pair of document and ``benchmark`` item (``item_id``, ``text``).

    The output has ``doc_id``, ``item_id`` and the best alignment's ``score``, ``similarity``
    (fraction of a perfect score) and document word range [``start_word``, ``end_word``). Case and
    punctuation are ignored. Null texts and texts shorter than a seed never match. Rows with the
    same id and text are deduplicated, as are items that share an id.
    """
    best = F.max(F.struct("score", "similarity", "start_word", "end_word")).alias(
        "best"
    )
    doc_id = F.when(~F.col("row_key.lacks_id"), F.col("row_key.id")).alias("doc_id")
    matches = (
        _find_matching_alignments(docs, benchmark, rule)
        .groupBy("row_key", "item_id")
        .agg(best)
    )
    return matches.select(doc_id, "item_id", "best.*")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Return the rows of ``docs`` that match no benchmark item, preserving all columns."""
    matched_keys = materialize(
        _find_matching_alignments(docs, benchmark, rule).select("row_key").distinct()
    )
    return (
        with_row_key(docs)
        .join(matched_keys, "row_key", "left_anti")
        .select("document.*")
    )


def _find_matching_alignments(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule
) -> DataFrame:
    configure_for_text(docs.sparkSession)
    texts = docs.select(sanitized_text().alias("text"), row_key().alias("row_key"))
    segments = materialize(_split_into_segments(benchmark, rule.seed_words))
    seeds = materialize(_select_rarest_seeds(segments, texts.select("text"), rule))
    passages = materialize(
        _extract_candidate_passages(
            texts, _broadcast_ngram_bitmap(seeds), rule.seed_words
        ).withColumn("passage", F.monotonically_increasing_id())
    )
    hits = passages.select("passage", F.explode("ngrams").alias("ngram"))
    pairs = (
        join_lookup(hits, seeds, "ngram", how="inner")
        .select("passage", "piece")
        .distinct()
    )
    candidates = join_lookup(
        passages.drop("ngrams").join(pairs, "passage"),
        segments.drop("ngrams"),
        "piece",
        how="inner",
    )
    aligned = _align_candidates(candidates.withColumn("length", F.size("item_words")))
    is_match = F.col("score") >= rule.passing_score(F.col("length"))
    return aligned.filter(
        is_match | (F.col("longest_run") >= rule.excerpt_words)
    ).select(
        "row_key",
        "item_id",
        "score",
        (F.col("score") / (MATCH * F.col("length"))).alias("similarity"),
        (F.col("first_word") + F.col("start")).alias("start_word"),
        (F.col("first_word") + F.col("stop")).alias("end_word"),
    )


def _split_into_segments(benchmark: DataFrame, n: int) -> DataFrame:
    """Split items into ``SEGMENT_WORDS`` windows with 50% overlap; shorter items stay whole."""
    hash_list_type = pa.list_(pa.int64())
    segments_type = pa.list_(
        pa.struct({"item_words": hash_list_type, "ngrams": hash_list_type})
    )

    def split_item(words: np.ndarray) -> list[tuple]:
        last_start = max(len(words) - SEGMENT_WORDS, 0)
        starts = (
            [*range(0, last_start, SEGMENT_WORDS // 2), last_start]
            if len(words) >= n
            else []
        )
        segments = (words[start : start + SEGMENT_WORDS] for start in starts)
        return [(segment, hash_ngrams(segment, n)) for segment in segments]

    @F.arrow_udf("array<struct<item_words: array<long>, ngrams: array<long>>>")
    def split_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            [split_item(words) for words in hash_words(texts).lists()], segments_type
        )

    segments = benchmark.select("item_id", F.inline(split_texts(sanitized_text())))
    return segments.withColumn("piece", F.monotonically_increasing_id())


def _select_rarest_seeds(
    segments: DataFrame, texts: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Select each segment's seeds by corpus frequency, as (``piece``, ``ngram``) rows."""
    num_seeds = rule.seeds_needed(F.size("item_words")).alias("needed")
    ngrams = segments.select(
        "piece", num_seeds, F.posexplode("ngrams").alias("place", "ngram")
    )
    bitmap = _broadcast_ngram_bitmap(ngrams)
    n = rule.seed_words

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, _, hits in _scan_for_ngrams(batches, bitmap.value, n):
            yield pa.record_batch(
                list(np.unique(hits, return_counts=True)), ["ngram", "uses"]
            )

    counts = (
        texts.mapInArrow(count_ngrams, "ngram long, uses long")
        .groupBy("ngram")
        .sum("uses")
    )
    rarity_window = Window.partitionBy("piece").orderBy(
        F.asc_nulls_first("uses"), "ngram"
    )
    ranked = join_lookup(ngrams, counts.toDF("ngram", "uses"), "ngram").withColumn(
        "rarity", F.row_number().over(rarity_window)
    )
    # If an n-gram is too common to be a seed, use the rarest one in the excerpt that ends with it.
    lookback = rule.excerpt_words - n
    excerpt_window = (
        Window.partitionBy("piece").orderBy("place").rowsBetween(-lookback, 0)
    )
    seed = F.when(F.col("rarity") <= F.col("needed"), F.col("ngram")).when(
        F.col("place") >= lookback, F.min_by("ngram", "rarity").over(excerpt_window)
    )
    return drop_nulls(ranked.select("piece", seed.alias("ngram"))).distinct()


def _broadcast_ngram_bitmap(ngrams: DataFrame) -> Broadcast:
    """Broadcast a bitmap of ``BITMAP_BITS`` bits with the bit for each ``ngram`` hash set."""
    bits = ngrams.select(F.pmod("ngram", F.lit(BITMAP_BITS)).alias("bit"))
    bitmasks = bits.groupBy(F.expr("bit div 64")).agg(
        F.expr("bit_or(shiftleft(1L, int(bit % 64)))")
    )
    indices, values = bitmasks.toArrow().columns
    bitmap = np.zeros(BITMAP_BITS // 64, np.int64)
    bitmap[indices.to_numpy()] = values.to_numpy()
    return ngrams.sparkSession.sparkContext.broadcast(bitmap)


def _scan_for_ngrams(
    batches: Iterator[pa.RecordBatch], bitmap: np.ndarray, n: int
) -> Iterator[tuple[pa.RecordBatch, Ragged, np.ndarray, np.ndarray]]:
    """Yield each batch slice with its word hashes and the positions and hashes of bitmap hits."""
    for batch in batches:
        for batch_slice in iter_batch_slices(batch["text"], TEXT_BATCH_BYTES):
            words = hash_words(batch["text"][batch_slice])
            ngrams = hash_ngrams(words.values, n)
            bits = ngrams & (BITMAP_BITS - 1)
            positions = np.flatnonzero(bitmap[bits >> 6] >> (bits & 63) & 1)
            text_ends = words.bounds[np.searchsorted(words.bounds, positions, "right")]
            positions = positions[positions + n <= text_ends]
            yield batch[batch_slice], words, positions, ngrams[positions]


def _extract_candidate_passages(
    texts: DataFrame, bitmap: Broadcast, n: int
) -> DataFrame:
    """Extract each ``SEGMENT_WORDS`` window containing a seed hit, with a margin on both sides."""

    def extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for docs, words, positions, hits in _scan_for_ngrams(batches, bitmap.value, n):
            doc_indices = np.searchsorted(words.bounds, positions, "right") - 1
            window_starts = (
                positions - (positions - words.bounds[doc_indices]) % SEGMENT_WORDS
            )
            window_starts, first_hits = np.unique(window_starts, return_index=True)
            doc_indices = doc_indices[first_hits]
            starts = np.maximum(window_starts - MARGIN_WORDS, words.bounds[doc_indices])
            stops = np.minimum(
                window_starts + SEGMENT_WORDS + MARGIN_WORDS,
                words.bounds[doc_indices + 1],
            )
            offsets = lengths_to_offsets(stops - starts)
            word_indices = np.arange(offsets[-1]) + np.repeat(
                starts - offsets[:-1], stops - starts
            )
            yield pa.record_batch(
                {
                    "row_key": docs["row_key"].take(doc_indices),
                    "first_word": starts - words.bounds[doc_indices],
                    "words": Ragged(words.values[word_indices], offsets).to_arrow(),
                    "ngrams": Ragged(hits, np.append(first_hits, len(hits))).to_arrow(),
                }
            )

    key_ddl = texts.select("row_key").schema.toDDL()
    return texts.mapInArrow(
        extract_passages,
        f"{key_ddl}, first_word long, words array<long>, ngrams array<long>",
    )


def _align_candidates(candidates: DataFrame) -> DataFrame:
    """Align ``item_words`` with ``words`` and replace both with the ``Alignments`` fields."""
    sequence_cols = ["item_words", "words"]

    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, len(batch), PAIRS_PER_BATCH):
                pairs = batch.slice(offset, PAIRS_PER_BATCH)
                alignments = align(
                    *(Ragged.from_arrow(pairs[name]) for name in sequence_cols)
                )
                passthrough = pairs.drop_columns(sequence_cols)
                yield pa.record_batch(
                    dict(zip(passthrough.schema.names, passthrough.columns))
                    | alignments._asdict()
                )

    passthrough_ddl = candidates.drop(*sequence_cols).schema.toDDL()
    alignment_ddl = ", ".join(f"{name} long" for name in Alignments._fields)
    return candidates.mapInArrow(align_batches, f"{passthrough_ddl}, {alignment_ddl}")
