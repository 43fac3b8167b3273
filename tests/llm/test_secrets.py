"""Tests for secret scanning. All credentials in this file are fake."""

from pyspark.sql import functions as F

from barwright.llm import queries
from barwright.llm.secret_scan import detect_secret_spans
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_includes,
    collect_by_id,
    documents,
    generate_random_texts,
    read_sample_column,
)
from tests.support import make_df

TEXT_FRAGMENTS = [
    *"token PassWord api_key APIKEY ſecret = : \" ' abc 0123456789ab cdef01234567 AKIA QWERTY78 😀 é -".split(),
    " ",
    "token=",
    "\n",
]


def test_base_spans_match_brute_force_reference(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        "token=abcdef " * 5_000,
        *generate_random_texts(TEXT_FRAGMENTS, 5_000),
        *read_sample_column("documents", "text").values(),
    ]
    docs = documents(spark, texts, repeated=[7]).withColumn(
        "source", F.lit(None).cast("string")
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    actual = collect_by_id(queries.secrets(spark, tmp_path))
    assert_includes(
        actual,
        {
            doc_id: brute_force.detect_secrets(text or "")
            for doc_id, text in enumerate(texts)
        },
    )
    assert all(
        sum(row[name] > 0 for row in actual.values()) > 5
        for name in ("n_assign", "n_access", "n_hex")
    )


def test_example_or_live_verdict_depends_on_owner_count_not_duplicate_count(spark):
    rows = [
        ("token = Zq8Lm2Vx91Kd", f"owner{i % 5}", f"repo{i % 10}") for i in range(3_000)
    ]
    rows += [("secret: 'Hy7Pw3Nc65Rb'", "owner0", f"repo{i}") for i in range(40)]
    rows += [("password=changeme", None, None), ("passwd=aaaaaaab", None, None)] * 2
    docs = make_df(
        spark,
        [(doc_id, *row) for doc_id, row in enumerate(rows)],
        "doc_id long, text string, who string, place string",
    )
    verdict_counts_df = (
        detect_secret_spans(docs, "who", "place")
        .groupBy("verdict", "n_owners", "n_repositories")
        .count()
    )
    assert sorted(verdict_counts_df.collect()) == [
        ("example", 5, 10, 3_000),
        ("live", 1, 40, 40),
        ("placeholder", 1, 1, 4),
    ]
    assert detect_secret_spans(docs.limit(0), "who", "place").collect() == []


def test_additional_secret_kinds_are_reported_only_when_live(spark, tmp_path):
    unique_text = "db://me:Xk29fLq8Zr@host"
    shared_text = "Bearer Qw3Er5Ty7Ui9Op1As2Df4Gh token=Qw3Er5Ty7Ui9"
    rows = [
        (0, unique_text, "a"),
        *((doc_id, shared_text, source) for doc_id, source in enumerate("abc", 1)),
    ]
    make_df(spark, rows, "doc_id long, text string, source string").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    actual = sorted(
        queries.secrets(spark, tmp_path)
        .select("doc_id", "spans", "n_live", "n_example")
        .collect()
    )
    assert actual == [
        (0, "url:2:19", 1, 0),
        *((doc_id, "assign:31:49", 0, 2) for doc_id in (1, 2, 3)),
    ]


def test_detects_jwt_with_arbitrarily_long_header(spark):
    token = "eyJ" + "aB3dE5gH7jK9" * 170 + ".eyJzdWIiOiIxMjM0.Qw3Er5Ty7Ui9Op1As2Df4Gh"
    texts = [f"x-{token}", "-eyJ" * 200_000 + f" {token}", "eyJabcdefgh." * 50_000]
    spans_df = detect_secret_spans(documents(spark, texts), "owner", "doc_id").filter(
        "kind = 'jwt'"
    )
    assert {
        row.doc_id: texts[row.doc_id][row.start : row.end] for row in spans_df.collect()
    } == {0: token, 1: token}
