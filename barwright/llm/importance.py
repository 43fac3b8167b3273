"""Sample documents that resemble a target dataset, using importance resampling on hashed word n-grams.

Based on Xie et al., "Data Selection for Language Models via Importance Resampling", 2023. Taking the top log weights
after adding Gumbel noise is equivalent to weighted sampling without replacement.
"""

import math
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import batched, chain, repeat
from operator import mod
from zlib import crc32

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwright.llm.corpus import WORD_TRANSLATION_TABLE, map_utf8
from barwright.llm.lookups import dedupe_texts, select_documents
from barwright.operators.ranking import with_row_numbers
from barwright.runtime import scratch_table

# Log values are fixed-point integers (thousandths), so sums and ties are exact.
_SCALE = 1000
_ROWS_PER_BATCH = 10_000


@dataclass(frozen=True)
class NgramFeatureConfig:
    """Hashed n-gram features: 1 to ``longest`` words, joined by spaces and hashed into ``buckets`` with CRC-32.

    The bucket count bounds the data collected and broadcast, regardless of corpus size.
    """

    longest: int = 2
    buckets: int = 10_000

    @staticmethod
    def words(text: bytes) -> list[bytes]:
        """Tokenize into runs of digits, letters and non-ASCII bytes, lowercasing only A-Z."""
        return text.translate(WORD_TRANSLATION_TABLE).split()

    def of(self, words: list[bytes]) -> Iterator[int]:
        """Return each n-gram's bucket. Each prefix's checksum seeds the next word's, so no n-gram string is built."""
        ngram_hashes = [list(map(crc32, words))]
        for prefix_len in range(1, self.longest):
            ngram_hashes.append(
                list(
                    map(
                        crc32,
                        words[prefix_len:],
                        map(crc32, repeat(b" "), ngram_hashes[-1]),
                    )
                )
            )
        return map(mod, chain(*ngram_hashes), repeat(self.buckets))


def feature_counts(
    df: DataFrame, features: NgramFeatureConfig = NgramFeatureConfig()
) -> dict[int, int]:
    """Count the features of the ``text`` column per bucket. Each task pre-aggregates to one count per bucket."""

    def count_partition(docs: Iterator[tuple[int, bytes]]) -> Iterator[tuple]:
        counts = Counter()
        for _, text in docs:
            counts.update(features.of(features.words(text)))
        yield list(counts), list(counts.values())

    partial_counts = map_utf8(
        df.select(F.lit(0).alias("doc_id"), "text"),
        count_partition,
        "bucket long, count long",
    )
    return dict(partial_counts.groupBy("bucket").agg(F.sum("count")).collect())


def bucket_log_ratios(
    corpus_counts: Mapping[int, int], target_counts: Mapping[int, int], buckets: int
) -> list[int]:
    """Return each bucket's scaled log ratio of target to corpus probability, with add-one smoothing."""
    corpus_total, target_total = (
        sum(counts.values()) + buckets for counts in (corpus_counts, target_counts)
    )
    ratios = (
        (target_counts.get(bucket, 0) + 1.0)
        * corpus_total
        / ((corpus_counts.get(bucket, 0) + 1.0) * target_total)
        for bucket in range(buckets)
    )
    return [math.floor(_SCALE * math.log(ratio)) for ratio in ratios]


def importance_weights(
    docs: DataFrame,
    log_ratios: Sequence[int],
    features: NgramFeatureConfig = NgramFeatureConfig(),
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_features`` and ``weight`` for each document.

    The weight is the mean log ratio of the document's features, rounded down, or 0 if it has none.
    """
    ratios_broadcast = docs.sparkSession.sparkContext.broadcast(list(log_ratios))

    def compute_weight(doc_id: int, text: bytes) -> tuple:
        words = features.words(text)
        doc_ratios = list(map(ratios_broadcast.value.__getitem__, features.of(words)))
        return (
            doc_id,
            len(words),
            len(doc_ratios),
            sum(doc_ratios) // max(len(doc_ratios), 1),
        )

    def process_partition(rows: Iterator[tuple[int, bytes]]) -> Iterator[Iterator]:
        for batch in batched((compute_weight(*row) for row in rows), _ROWS_PER_BATCH):
            yield map(list, zip(*batch))

    return map_utf8(
        docs,
        process_partition,
        "doc_id long, n_words long, n_features long, weight long",
    )


def _gumbel_noise(seed: int) -> Column:
    """Derive Gumbel noise from ``seed`` and ``doc_id``, so sampling is deterministic across retries and clusters."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / 2.0**32
    return F.floor(-_SCALE * F.log(-F.log(uniform)))


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 25,
    min_words: int = 20,
    seed: int = 7,
    features: NgramFeatureConfig = NgramFeatureConfig(),
) -> DataFrame:
    """Sample ``percent`` of the documents with at least ``min_words``, rounded down, favouring those like ``target``.

    Returns every document with ``doc_id``, ``n_features``, ``weight``, ``score`` (weight plus noise), ``rank`` within
    the sample (1-based; null if not sampled) and ``n_words``. Ties are broken by ascending ``doc_id``. Texts are read
    twice and never shuffled, and ranks come from a distributed sort.

    A null or empty text has no features and weight 0. Duplicate documents count once, whereas every row of ``target``
    counts. ``target`` needs only a ``text`` column; if it is empty, its bucket distribution is uniform.
    """
    deduped = dedupe_texts(docs)
    log_ratios = bucket_log_ratios(
        feature_counts(deduped, features),
        feature_counts(target, features),
        features.buckets,
    )
    weighted = importance_weights(deduped, log_ratios, features)
    scored = scratch_table(
        weighted.withColumn("score", F.col("weight") + _gumbel_noise(seed))
    )
    too_short = F.col("n_words") < min_words
    sample_size = percent * scored.filter(~too_short).count() // 100
    ranked = with_row_numbers(scored, [too_short, F.desc("score"), "doc_id"], "rank")
    rank = F.when(F.col("rank") <= sample_size, F.col("rank"))
    return ranked.select(
        "doc_id", "n_features", "weight", "score", rank.alias("rank"), "n_words"
    )


def filter_sampled_documents(docs: DataFrame, sample: DataFrame) -> DataFrame:
    """Return the documents ranked in a :func:`resample` result, preserving all columns and duplicate rows."""
    return select_documents(docs, sample.filter(F.isnotnull("rank")))
