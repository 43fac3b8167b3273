"""Pipeline stages that turn a raw corpus into training sequences. Each consumes the previous stage's output.

Filter stages return the retained rows unchanged, with all their columns. They drop rows with a null ``doc_id`` and
treat null text as empty. Duplicate rows are kept or dropped together, except by exact deduplication, which keeps one
of them. Empty input produces empty output.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barwright.llm.decontamination import benchmark_matches
from barwright.llm.exact_dedup import DigestIndex, drop_exact_duplicates
from barwright.llm.lookups import exclude_documents
from barwright.llm.near_dedup import find_near_duplicates
from barwright.llm.packing import pack_sequences
from barwright.llm.token_ids import token_pieces
from barwright.llm.toxicity import ToxicityModel, drop_toxic, train_toxicity
from barwright.runtime import output_dir
from barwright.settings import DEFAULTS

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 0


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None) -> str:
    """Return the path of ``name`` in ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` env variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def held_out() -> Column:
    """Return a predicate for the 20% of ids whose labels are held out from training for model evaluation."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def build_toxicity_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> ToxicityModel:
    """Train a toxicity model on ``docs`` using the ``labels`` table, excluding the holdout set."""
    return train_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~held_out())
    )


def open_digest_index(spark: SparkSession, index_dir: str | None) -> DigestIndex:
    """Open the index written to ``index_dir`` by earlier batches, or create one in the shared output directory."""
    return DigestIndex(spark, index_dir or output_dir(spark, DEFAULTS))


def training_pieces(docs: DataFrame, tokenizer_dir: str | None) -> DataFrame:
    return token_pieces(
        docs,
        resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir),
        SEQUENCE_TOKENS,
        END_OF_DOCUMENT,
    )


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not."""
    return drop_toxic(docs, build_toxicity_model(spark, docs, data_dir))


def remove_exact_copies(
    spark: SparkSession, docs: DataFrame, data_dir: str, index_dir: str | None = None
) -> DataFrame:
    """Deduplicate by exact text, keeping the largest id and dropping texts that are already in the index."""
    return drop_exact_duplicates(docs, open_digest_index(spark, index_dir))


def remove_near_copies(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (similarity threshold of 0.8 on five-word shingles)."""
    return exclude_documents(docs, find_near_duplicates(docs).filter(~F.col("kept")))


def remove_contaminated(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table."""
    return exclude_documents(
        docs, benchmark_matches(docs, read_table(spark, data_dir, "benchmark"))
    )


def pack_documents(
    spark: SparkSession,
    docs: DataFrame,
    data_dir: str,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Tokenize documents into pieces and assign each piece a training sequence and an offset within it."""
    return pack_sequences(training_pieces(docs, tokenizer_dir), SEQUENCE_TOKENS)
