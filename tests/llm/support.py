"""Test corpora and shared helpers."""

import random
import string
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df, get_sample_dir

# Column names that the operators use internally and that may also appear in the input.
CONFLICTING_COLUMNS = """
    a b base bucket component_id count digest end gram ids keep_id kept key kind label length n_tokens node offset
    owner place rule score sequence_id shingles size start toxic value words""".split()

# Edge cases that every operator must handle.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "\x00",
    "𝒜 😀 é",
    "word " * 200_000,
    "a" * 100_000,
    "7" * 50_000,
]


def documents(
    spark: SparkSession, texts: Iterable[str | None], repeated: Iterable[int] = ()
) -> DataFrame:
    """Build a documents DataFrame with sequential IDs starting at 0.

    Also adds a duplicate row for each ID in ``repeated``, a copy of the first row with a null ID, and an all-null
    column for each name in ``CONFLICTING_COLUMNS``.
    """
    rows = list(enumerate(texts))
    rows += [rows[doc_id] for doc_id in repeated] + [
        (None, text) for _, text in rows[:1]
    ]
    null_columns = dict.fromkeys(CONFLICTING_COLUMNS, F.lit(None).cast("string"))
    return make_df(spark, rows, "doc_id long, text string").withColumns(null_columns)


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict[int, dict]:
    rows = df.toArrow().to_pylist()
    assert len({row[key] for row in rows}) == len(rows)
    return {row.pop(key): row for row in rows}


def read_sample_column(table: str, column: str, scale: str = "sf0.01") -> dict:
    arrow_table = pq.read_table(f"{get_sample_dir(scale)}/{table}.parquet")
    return dict(zip(arrow_table[0].to_pylist(), arrow_table[column].to_pylist()))


def words(rng: random.Random, count: int) -> list[str]:
    return [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 8)))
        for _ in range(count)
    ]


def generate_random_texts(
    fragments: list[str], count: int, longest: int = 14
) -> list[str]:
    """Generate random concatenations of ``fragments``, using a fixed seed for reproducibility."""
    rng = random.Random(1)
    return [
        "".join(rng.choices(fragments, k=rng.randint(1, longest))) for _ in range(count)
    ]


def write_texts(spark: SparkSession, output_dir, texts: Iterable[str | None]) -> str:
    documents(spark, texts).write.parquet(f"{output_dir}/documents.parquet")
    return str(output_dir)


def assert_includes(actual: dict[int, dict], expected: dict[int, dict]) -> None:
    """Assert that the IDs match and each row has the expected values, ignoring extra columns."""
    assert actual.keys() == expected.keys()
    for doc_id, expected_row in expected.items():
        assert {
            column: actual[doc_id][column] for column in expected_row
        } == expected_row, doc_id


def get_query_plan(df: DataFrame, capsys) -> str:
    df.explain()
    return capsys.readouterr().out
