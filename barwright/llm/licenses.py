"""License detection by n-gram diagonal voting, using only built-in DataFrame functions.

The *diagonal* of a matching k-gram is its position in the document minus its position in the template. All k-grams of
an exact copy share one diagonal. An inserted or deleted word shifts the following k-grams to an adjacent diagonal.
"""

import math
import re
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import batched, pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barwright.llm.corpus import ascii_lower, literal_table, texts
from barwright.llm.license_templates import TEMPLATES, Template
from barwright.runtime import scratch_table

# Matches digits, lowercase ASCII letters and all non-ASCII characters.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_WORD_OF_ANY_CASE = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# Longer templates are split into several passages to keep each verification cheap.
PASSAGE_WORDS = 50

# Maximum number of passages matched in one pass over the texts, which bounds the broadcast size.
PASSAGES_PER_PASS = 10_000

_PASSAGE = "passage int, template int, label string, text string, gram_size int, budget int, template_words int"


class LicenseScan(NamedTuple):
    """The output of :func:`license_spans` and the word count (``n_words``) of each ``doc_id``."""

    spans: DataFrame
    sizes: DataFrame


def _words(text: Column) -> Column:
    return F.regexp_extract_all(ascii_lower(text), F.lit(WORD), 0)


def _split_templates(templates: Sequence[Template], k: int) -> Iterator[dict]:
    """Split templates into even passages, with n-grams short enough that one survives any edits within the budget."""
    tokenized = [re.findall(_WORD_OF_ANY_CASE, template.text) for template in templates]
    if not (
        tokenized
        and all(tokenized)
        and all(0 <= template.edit_percent < 100 for template in templates)
    ):
        raise ValueError(
            "Give templates that each have a word, and allow edits in less than all of them"
        )
    for template_id, (template, words) in enumerate(zip(templates, tokenized)):
        num_parts = math.ceil(len(words) / PASSAGE_WORDS)
        for start, end in pairwise(
            len(words) * part // num_parts for part in range(num_parts + 1)
        ):
            budget = (end - start) * template.edit_percent // 100
            yield {
                "template": template_id,
                "label": template.label,
                "text": " ".join(words[start:end]),
                "gram_size": min(k, (end - start) // (budget + 1)),
                "budget": budget,
                "template_words": len(words),
            }


def _build_passage_table(spark: SparkSession, passages: Sequence[dict]) -> DataFrame:
    passage_df = literal_table(spark, passages, _PASSAGE).withColumn(
        "wording", _words(F.col("text"))
    )
    return passage_df.withColumn("length", F.size("wording")).drop("text")


def _explode_ngrams(rows: DataFrame, gram_sizes: Sequence[int]) -> DataFrame:
    """Explode ``words`` into one row per position (``place``) and n-gram ``size``, with the n-gram hash in ``gram``."""
    position = F.col("place")
    hashes = [
        F.struct(
            F.lit(size).alias("size"),
            F.xxhash64(
                F.lit(size),
                *(F.get("words", position + offset) for offset in range(size)),
            ).alias("gram"),
        )
        for size in gram_sizes
    ]
    # posexplode_outer stops the optimizer from adding an empty-array filter, which would tokenize each text twice.
    exploded = rows.select(
        "*", F.posexplode_outer("words").alias("place", "word")
    ).drop("word")
    return exploded.select("*", F.inline(F.array(*hashes)))


def _find_ngram_hits(
    docs: DataFrame, passage_df: DataFrame, gram_sizes: Sequence[int]
) -> DataFrame:
    """Return one row per n-gram match with a ``passage``, including its ``diagonal`` and the document's ``n_words``.

    The first of each run of consecutive hits carries the ``excerpt`` that would contain a copy at that position, so
    full texts are never shuffled or read again. A document without hits gets one row with a null passage.
    """
    position = F.col("place")
    budget = F.col("budget")
    diagonal = F.col("diagonal")
    is_full_gram = (F.col("size") == F.col("gram_size")) & (
        position + F.col("size") <= F.col("length")
    )
    passage_grams = (
        _explode_ngrams(passage_df.withColumnRenamed("wording", "words"), gram_sizes)
        .filter(is_full_gram)
        .select(
            "gram",
            "passage",
            "length",
            "budget",
            position.alias("offset"),
            F.get("words", position - 1).alias("lead"),
        )
    )
    doc_grams = _explode_ngrams(
        texts(docs).select("doc_id", _words(F.col("text")).alias("words")), gram_sizes
    )
    is_first_gram = (F.coalesce(position, F.lit(0)) == 0) & (
        F.col("size") == gram_sizes[0]
    )
    hits = doc_grams.join(F.broadcast(passage_grams), "gram", "left").filter(
        F.isnotnull("passage") | is_first_gram
    )
    starts_run = F.isnotnull("passage") & ~F.coalesce(
        F.get("words", position - 1) == F.col("lead"), F.lit(False)
    )
    excerpt = F.slice(
        "words",
        F.greatest(diagonal - budget, F.lit(0)) + 1,
        F.col("length") + 2 * budget,
    )
    extra_columns = {
        "excerpt": F.when(starts_run, excerpt),
        "n_words": F.size("words").cast("long"),
    }
    aligned_hits = hits.withColumn("diagonal", position - F.col("offset")).withColumns(
        extra_columns
    )
    return aligned_hits.select("doc_id", "passage", "diagonal", *extra_columns)


def _find_candidates(hits: DataFrame, passage_df: DataFrame) -> DataFrame:
    """Group diagonals whose gaps are within the edit budget into a ``chain``, and keep chains with enough votes."""
    diagonal = F.col("diagonal")
    budget = F.col("budget")
    # Hits are sparse, and every later step can reuse a single repartition by doc_id.
    by_diagonal = (
        hits.filter(F.isnotnull("passage"))
        .repartition("doc_id")
        .groupBy("doc_id", "passage", "diagonal")
    )
    votes = by_diagonal.agg(
        F.count("*").alias("votes"), F.max("excerpt").alias("excerpt")
    )
    window = Window.partitionBy("doc_id", "passage").orderBy("diagonal")
    chains = (
        votes.join(F.broadcast(passage_df), "passage")
        .withColumn("apart", diagonal - F.lag("diagonal").over(window) > budget)
        .withColumn("chain", F.count_if("apart").over(window))
        .withColumn(
            "votes",
            F.sum("votes").over(Window.partitionBy("doc_id", "passage", "chain")),
        )
    )
    # Each edit invalidates at most gram_size n-grams.
    return chains.filter(
        F.col("votes") > F.col("length") - F.col("gram_size") * (budget + 1)
    )


def _encode_words_as_chars(words_col: str) -> Column:
    """Encode each word as one character: its first position in the passage, or a shared placeholder if absent."""
    return F.array_join(
        F.transform(
            words_col, lambda word: F.char(F.array_position("wording", word) + 1)
        ),
        "",
    )


def _verify_candidates(candidates: DataFrame) -> DataFrame:
    """Return the span with the fewest ``edits`` for each chain, provided it is within the edit budget.

    Shifting a span's start or end by one word from the diagonal costs one edit, so the shifts tried are limited to
    the smaller of the budget and the edit distance of the unshifted span.
    """
    length = F.col("length")
    budget = F.col("budget")
    diagonal = F.col("diagonal")
    excerpt_start = F.greatest(diagonal - budget, F.lit(0))

    def score_span(start_shift: Column, end_shift: Column) -> Column:
        start = F.greatest(diagonal + start_shift, excerpt_start)
        end = F.least(diagonal + length + end_shift, excerpt_start + F.size("excerpt"))
        edits = F.levenshtein(
            F.substring("seen", start - excerpt_start + 1, end - start), "wanted"
        )
        return F.struct(
            edits.alias("edits"),
            F.abs(end - start - length),
            start.alias("start"),
            end.alias("end"),
        )

    max_shift = F.least(score_span(F.lit(0), F.lit(0))["edits"], budget)
    encoded = candidates.withColumns(
        {
            "seen": _encode_words_as_chars("excerpt"),
            "wanted": _encode_words_as_chars("wording"),
        }
    )
    spans = F.transform(
        "moves",
        lambda start_shift: F.transform(
            "moves", lambda end_shift: score_span(start_shift, end_shift)
        ),
    )
    best_spans = encoded.withColumn(
        "moves", F.sequence(-max_shift, max_shift)
    ).withColumn("span", F.array_min(F.flatten(spans)))
    group_cols = [
        "doc_id",
        "passage",
        "template",
        "label",
        "length",
        "budget",
        "template_words",
    ]
    chains = best_spans.groupBy(*group_cols, "chain").agg(F.min("span").alias("span"))
    return chains.select(*group_cols, "span.edits", "span.start", "span.end").filter(
        F.col("edits") <= budget
    )


def _merge_adjacent_matches(matches: Sequence[DataFrame]) -> DataFrame:
    """Merge consecutive passages of a template that are adjacent in a document into a single span."""
    window = Window.partitionBy("doc_id", "template").orderBy("start", "passage")
    is_next_passage = F.col("passage") == F.lag("passage").over(window) + 1
    continues_run = is_next_passage & (
        F.col("start") - F.lag("end").over(window) <= F.col("budget")
    )
    flagged = reduce(DataFrame.union, matches).withColumn(
        "opens", ~F.coalesce(continues_run, F.lit(False))
    )
    runs = flagged.withColumn("run", F.count_if("opens").over(window)).groupBy(
        "doc_id", "template", "label", "run"
    )
    return runs.agg(
        F.min("start").cast("long").alias("start_word"),
        F.max("end").cast("long").alias("end_word"),
        (F.sum(F.col("length") - F.col("edits")) / F.max("template_words")).alias(
            "similarity"
        ),
    ).drop("run")


def _iter_block_hits(
    docs: DataFrame, templates: Sequence[Template], k: int
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield the n-gram hits and the passage table for each block of passages."""
    passages = (
        passage | {"passage": passage_id}
        for passage_id, passage in enumerate(_split_templates(templates, k))
    )
    for block in batched(passages, PASSAGES_PER_PASS):
        passage_df = _build_passage_table(docs.sparkSession, block)
        yield _find_ngram_hits(
            docs, passage_df, sorted({passage["gram_size"] for passage in block})
        ), passage_df


def license_spans(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES, k: int = 3
) -> DataFrame:
    """Find the document spans that match any of the ``templates``, ignoring case, punctuation and line breaks.

    Each n-gram of ``k`` words (fewer if edits could invalidate every n-gram) is joined to its template positions and
    votes for a diagonal. Nearby diagonals are merged, and candidates with enough votes are verified by word-level
    edit distance. The output columns are ``doc_id``, ``template`` (index into ``templates``), ``label``,
    ``start_word`` (zero-based), ``end_word`` (exclusive) and ``similarity`` (the fraction of the template matched).

    Every copy within its edit budget is found. A long template also matches when only one of its passages is quoted,
    and a template that allows no edits yields a span for every occurrence, including overlapping ones. Null and empty
    texts yield no spans, and duplicate rows yield their spans only once.
    """
    return _merge_adjacent_matches(
        [
            _verify_candidates(_find_candidates(*block))
            for block in _iter_block_hits(docs, templates, k)
        ]
    )


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES, k: int = 3
) -> LicenseScan:
    """Compute license spans and word counts from the same scan of the texts. Duplicate rows yield one word count."""
    blocks = [
        (scratch_table(hits), passage_df)
        for hits, passage_df in _iter_block_hits(docs, templates, k)
    ]
    word_counts = blocks[0][0].groupBy("doc_id").agg(F.max("n_words").alias("n_words"))
    return LicenseScan(
        _merge_adjacent_matches(
            [_verify_candidates(_find_candidates(*block)) for block in blocks]
        ),
        word_counts,
    )
