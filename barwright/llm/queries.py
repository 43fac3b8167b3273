"""Queries that apply each corpus operator to a full table in a data directory and return an auditable result."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barwright.llm import secret_scan, stages
from barwright.llm.corpus import literal_table
from barwright.llm.decontamination import benchmark_matches, contamination_report
from barwright.llm.exact_dedup import find_exact_duplicates
from barwright.llm.importance import resample
from barwright.llm.lexical_index import build_index
from barwright.llm.lexical_search import build_pair_postings, build_query_blocks, search
from barwright.llm.license_templates import BASE_PHRASES, TEMPLATES
from barwright.llm.licenses import scan_licenses
from barwright.llm.line_dedup import LineCountStore, drop_common_lines
from barwright.llm.near_dedup import SimilarityConfig, find_near_duplicates
from barwright.llm.packing import pack_sequences
from barwright.llm.pii import detect_pii_spans
from barwright.llm.pii_kinds import PII_KINDS
from barwright.llm.spans import span_report
from barwright.llm.stages import read_table
from barwright.llm.token_counts import count_tokens
from barwright.llm.toxicity import score_toxicity
from barwright.llm.url_filter import apply_url_rules
from barwright.runtime import output_dir
from barwright.settings import DEFAULTS

CONTEXT_TOKENS = 4096
RESULTS_PER_ITEM = 50

URL_RULES = (
    {"verdict": "allow", "host": "com", "path": "/"},
    {"verdict": "block", "host": "example.com", "path": "/en/"},
    {"verdict": "allow", "host": "www.example.com", "path": "/en/"},
    {"verdict": "block", "host": "net", "path": "/es/"},
    {"verdict": "block", "host": "net", "path": "/fr/"},
)


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the bytes and tokens in each document and flag those that exceed the model's context window."""
    model_path = stages.resolve_tokenizer_path("piece_bpe_32k.model", tokenizer_dir)
    counts_df = count_tokens(read_table(spark, data_dir, "documents"), model_path)
    return counts_df.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def exact_dedup(
    spark: SparkSession, data_dir: str, index_dir: str | None = None
) -> DataFrame:
    """Map each document to the canonical copy of its text, which is the one with the largest id."""
    docs = read_table(spark, data_dir, "documents")
    return find_exact_duplicates(docs, stages.open_digest_index(spark, index_dir)).drop(
        "n_rows"
    )


def _concat_distinct_labels(labels: Column) -> Column:
    return F.concat_ws(",", F.array_sort(F.collect_set(labels)))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses that each document names or quotes. Base metrics count only the three most common names.

    Duplicate rows produce a single result.
    """
    scan = scan_licenses(read_table(spark, data_dir, "documents"))
    is_base = F.col("template").isin(
        [TEMPLATES.index(phrase) for phrase in BASE_PHRASES]
    )
    summary_df = scan.spans.groupBy("doc_id").agg(
        F.count_if(is_base).alias("n_base"),
        F.min(F.when(is_base, F.col("start_word"))).alias("first_word"),
        F.max(F.when(is_base, F.col("start_word"))).alias("last_word"),
        _concat_distinct_labels(F.when(is_base, F.col("label"))).alias("base_labels"),
        _concat_distinct_labels(F.col("label")).alias("labels"),
        F.max("similarity").alias("score"),
    )
    return scan.sizes.join(summary_df, "doc_id", "left").fillna(
        {"n_base": 0, "base_labels": "", "labels": "", "score": 0.0}
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and its offending sentences as ``start:end``, most toxic first."""
    docs = read_table(spark, data_dir, "documents")
    offending = F.transform(
        "offending",
        lambda sentence: F.concat_ws(":", sentence["start"], sentence["end"]),
    )
    return score_toxicity(
        docs, stages.build_toxicity_model(spark, docs, data_dir)
    ).select(
        "doc_id",
        stages.held_out().alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        F.concat_ws(",", offending).alias("offending"),
    )


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the secrets in each document: all matches of the three base kinds, plus other kinds classified as live.

    Each document is treated as a repository, and as its own owner unless the table has a ``source`` column. ``n_live``
    counts the document's distinct values that have few owners, and ``n_example`` those that are widely copied.
    """
    docs = read_table(spark, data_dir, "documents")
    spans = secret_scan.detect_secret_spans(
        docs, "source" if "source" in docs.columns else "doc_id", repository="doc_id"
    )
    verdict = F.col("verdict")
    is_base = F.col("kind").isin(*secret_scan.BASE_KINDS)
    reported_spans = spans.filter(is_base | (verdict == "live")).withColumn(
        "base", is_base
    )
    report_df = span_report(
        docs, reported_spans, list(secret_scan.DETECTORS), secret_scan.BASE_KINDS
    )
    secret_hash = F.col("secret_sha256")
    hash_sets = {
        f"n_{name}": F.collect_set(F.when(verdict == name, secret_hash))
        for name in ("live", "example")
    }
    counts_df = spans.groupBy("doc_id").agg(
        *(F.size(col).cast("long").alias(name) for name, col in hash_sets.items())
    )
    return report_df.join(counts_df, "doc_id", "left").fillna(0, list(hash_sets))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by its longest matching rule in :data:`URL_RULES`. Unmatched pages are allowed."""
    rules_df = literal_table(
        spark, URL_RULES, "verdict string, host string, path string"
    )
    return apply_url_rules(read_table(spark, data_dir, "pages"), rules_df)


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether and where each document contains a benchmark passage."""
    docs = read_table(spark, data_dir, "documents")
    return contamination_report(
        docs, benchmark_matches(docs, read_table(spark, data_dir, "benchmark"))
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII: well-formed emails, IPs, cards and phones, plus spans found by weak supervision."""
    docs = read_table(spark, data_dir, "documents")
    kind_names = [kind.name for kind in PII_KINDS]
    base_names = [kind.name for kind in PII_KINDS if kind.base]
    return span_report(docs, detect_pii_spans(docs), kind_names, base_names)


def packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum instead of its token ids."""
    pieces = stages.training_pieces(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    )
    # A piece that fills a sequence is never split, so its checksum can be shuffled instead of its ids.
    ids = F.when(F.col("length") < stages.SEQUENCE_TOKENS, F.col("ids"))
    packed_df = pack_sequences(
        pieces.withColumns({"uncut_crc32": F.crc32("ids"), "ids": ids}),
        stages.SEQUENCE_TOKENS,
    )
    checksum = F.coalesce(F.crc32("ids"), "uncut_crc32").alias("ids_crc32")
    return packed_df.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using a similarity threshold of 0.8 on four-word shingles."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), SimilarityConfig(shingle_words=4)
    )


def ranked_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 documents by BM25 for each benchmark item. The items determine which term pairs are indexed."""
    index = build_index(read_table(spark, data_dir, "documents"))
    query_blocks = build_query_blocks(index, read_table(spark, data_dir, "benchmark"))
    return search(
        index, build_pair_postings(index, query_blocks), query_blocks, RESULTS_PER_ITEM
    )


def line_dedup(
    spark: SparkSession, data_dir: str, runs_dir: str | None = None
) -> DataFrame:
    """Drop lines found in ten or more documents, returning each document's line counts and cleaned-text digest."""
    store = LineCountStore(spark, runs_dir or output_dir(spark, DEFAULTS), min_docs=10)
    cleaned_df = drop_common_lines(
        read_table(spark, data_dir, "documents"), store, label=str(data_dir)
    )
    return cleaned_df.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def importance_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight each document by its similarity to the benchmark, and rank the 25% that are sampled by that weight."""
    return resample(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
