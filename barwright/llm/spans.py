"""Per-document summary of the spans detected by a scan."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwright.llm.corpus import texts


def _format_spans(spans: Column) -> Column:
    return F.concat_ws(
        ",",
        F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        ),
    )


def span_report(
    docs: DataFrame, spans: DataFrame, kinds: Sequence[str], base_kinds: Sequence[str]
) -> DataFrame:
    """Aggregate ``spans`` (``doc_id``, ``kind``, ``start``, ``end`` and a ``base`` flag) into one row per document.

    The ``spans`` output column lists them as ``kind:start:end``, sorted by start and then in the order of ``kinds``.
    ``base_sha256`` is the hash of that list restricted to base spans, and ``n_<kind>`` counts the base spans of each
    kind in ``base_kinds``.
    """
    kind_rank = F.array_position(F.lit(list(kinds)), F.col("kind"))
    spans_by_doc = spans.groupBy("doc_id").agg(
        F.array_sort(
            F.collect_set(
                F.struct("start", kind_rank.alias("order"), "end", "kind", "base")
            )
        ).alias("found")
    )
    docs_with_spans = (
        texts(docs).select("doc_id").distinct().join(spans_by_doc, "doc_id", "left")
    )
    base_spans = F.filter("found", lambda span: span["base"])

    def count_base_spans(kind: str) -> Column:
        count = F.array_size(F.filter(base_spans, lambda span: span["kind"] == kind))
        return F.coalesce(count, F.lit(0)).cast("long").alias(f"n_{kind}")

    return docs_with_spans.select(
        "doc_id",
        *map(count_base_spans, base_kinds),
        F.sha2(_format_spans(base_spans), 256).alias("base_sha256"),
        _format_spans(F.col("found")).alias("spans"),
    )
