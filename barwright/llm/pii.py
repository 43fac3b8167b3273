"""Detect PII with weak supervision, processing text only with built-in DataFrame functions.

High-recall patterns generate candidate spans, and regex, gazetteer and context labeling functions vote on each.
Expectation-maximization over the whole corpus estimates each function's reliability. The resulting probabilistic
labels train a final classifier on the words in and around each span, which also detects spans that get no votes.
"""

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwright.llm.corpus import literal_table, texts
from barwright.llm.pii_kinds import NEGATIVE_CUES, PII_KINDS, PiiKind, regex_alternation
from barwright.llm.weak_supervision import (
    ABSTAIN,
    AGAINST,
    FOR,
    LabelModel,
    fit_label_model,
)
from barwright.runtime import scratch_table

LABELERS = ("format", "boundary", "gazetteer", "context")
# Label model features and their cardinalities. Together with the votes, these bound the rows collected to the driver.
FEATURES = {"length_class": 5, "left_class": 4, "right_class": 3, "repetitive": 2}

# Final classifier features. Each is hashed into a fixed number of buckets, which bounds the broadcast weight tables.
WORD_FEATURES = ("word_before", "word_after", "first_word", "shape")
_WORD_BUCKETS = 1 << 15

# Smoothing pseudo-count: the number of uninformative observations added to each word when fitting its weight.
_NEUTRAL_SPANS = 10

_CONTEXT_CHARS = 48


def _extract_matches(kind: PiiKind) -> Column:
    """Extract the matches in ``text``, each with its left and right context from the adjacent gaps."""
    values = F.regexp_extract_all("text", F.lit(kind.pattern), 0)
    gaps = F.transform(
        F.split("text", kind.pattern),
        lambda gap, index: F.struct(
            F.lit(kind.name).alias("kind"),
            index.alias("number"),
            F.length(gap).alias("gap"),
            F.right(gap, F.lit(_CONTEXT_CHARS)).alias("before"),
            F.left(gap, F.lit(_CONTEXT_CHARS)).alias("first"),
        ),
    )
    # A lambda over a one-element array is the only way to bind an intermediate value, so the text is split only once.
    zipped = F.transform(
        F.array(gaps),
        lambda gap_array: F.arrays_zip(
            values.alias("value"),
            gap_array.alias("left"),
            F.slice(gap_array, 2, F.size(gap_array)).alias("right"),
        ),
    )
    return F.when(F.col("text").rlike(kind.pattern), F.flatten(zipped))


def _candidate_spans(docs: DataFrame, kinds: Sequence[PiiKind]) -> DataFrame:
    """Return each match's ``value``, ``number`` within its text and kind, ``gap`` since the last match, and context."""
    triggers = {
        trigger: f"trigger_{n}"
        for n, trigger in enumerate(dict.fromkeys(kind.trigger for kind in kinds))
    }
    df = texts(docs).withColumns(
        {name: F.col("text").rlike(trigger) for trigger, name in triggers.items()}
    )
    matches = F.array_compact(
        F.array(
            *(
                F.when(F.col(triggers[kind.trigger]), _extract_matches(kind))
                for kind in kinds
            )
        )
    )
    # inline_outer stops the optimizer from adding an empty-array filter, which would scan each text twice.
    matches_df = df.select(
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
        F.flatten(matches).alias("found"),
    ).select(
        "doc_id", "text_hash", F.inline_outer("found").alias("value", "left", "right")
    )
    return matches_df.filter(F.col("value").isNotNull()).select(
        "doc_id", "text_hash", "value", "left.*", F.col("right.first").alias("after")
    )


def _vote(positive: Column | None, negative: Column | None) -> Column:
    always_false = F.lit(False)
    negative_vote = F.when(always_false if negative is None else negative, AGAINST)
    return negative_vote.when(
        always_false if positive is None else positive, FOR
    ).otherwise(ABSTAIN)


def _preceded_by_cue(cues: str, max_words_between: int) -> Column:
    cue = rf"(?<!\p{{L}}){regex_alternation(cues)}(?!\p{{L}})"
    separator = r"[^\p{L}\p{N}\n]*+"
    return F.col("before").rlike(
        rf"(?iu){cue}{separator}(?:\p{{L}}++{separator}){{0,{max_words_between}}}\z"
    )


def _labeling_functions(kinds: Sequence[PiiKind]) -> dict[str, Column]:
    value = F.col("value")

    def dispatch_by_kind(build_expr: Callable[[PiiKind], Column]) -> Column:
        return F.coalesce(
            *(F.when(F.col("kind") == kind.name, build_expr(kind)) for kind in kinds)
        )

    def vote_by_format(kind: PiiKind) -> Column:
        return (
            F.when(kind.well_formed(value), FOR).otherwise(AGAINST)
            if kind.well_formed
            else F.lit(ABSTAIN)
        )

    def vote_by_gazetteer(kind: PiiKind) -> Column:
        return _vote(
            *(
                value.rlike(pattern) if pattern else None
                for pattern in (kind.listed, kind.delisted)
            )
        )

    is_partial_word = F.col("before").rlike(r"[\p{L}\p{N}_]\z") | F.col("after").rlike(
        r"\A[\p{L}\p{N}_]"
    )
    return {
        "format": dispatch_by_kind(vote_by_format),
        "boundary": _vote(None, is_partial_word),
        "gazetteer": dispatch_by_kind(vote_by_gazetteer),
        "context": _vote(
            dispatch_by_kind(lambda kind: _preceded_by_cue(kind.cues, 2)),
            _preceded_by_cue(NEGATIVE_CUES, 1),
        ),
    }


def _span_features() -> dict[str, Column]:
    value = F.col("value")
    left_context = F.col("before")
    next_char = F.left("after", F.lit(1))
    left_class = F.when(left_context.rlike(r"[:=] *\z"), 0).when(
        left_context.rlike(r"(?:\A|[.!?] |\n)\z"), 1
    )
    return {
        "length_class": F.least(F.floor(F.length(value) / 6), F.lit(4)).cast("int"),
        "left_class": left_class.when(left_context.endswith(" "), 2).otherwise(3),
        "right_class": F.when(next_char == " ", 0)
        .when(next_char.isin("", ".", ",", ";", "\n"), 1)
        .otherwise(2),
        "repetitive": value.rlike(r"(.)\1{3}").cast("int"),
    }


def _word_features() -> dict[str, Column]:
    shape = F.col("value")
    for pattern, symbol in ((r"\p{Ll}+", "a"), (r"\p{Lu}+", "A"), (r"\p{N}+", "0")):
        shape = F.regexp_replace(shape, pattern, symbol)
    word_sources = (F.reverse("before"), F.col("after"), F.col("value"))
    words = (
        *(F.lower(F.regexp_extract(text, r"\p{L}+", 0)) for text in word_sources),
        shape,
    )
    return {
        name: F.pmod(F.hash(word), F.lit(_WORD_BUCKETS))
        for name, word in zip(WORD_FEATURES, words)
    }


def labelled_candidates(
    docs: DataFrame, kinds: Sequence[PiiKind] = PII_KINDS
) -> DataFrame:
    """Return every candidate span with its :data:`LABELERS` votes and features, excluding the span text."""
    exprs = {**_labeling_functions(kinds), **_span_features(), **_word_features()}
    df = _candidate_spans(docs, kinds).select(
        "doc_id",
        "text_hash",
        "kind",
        "number",
        "gap",
        F.length("value").alias("size"),
        *(column.alias(name) for name, column in exprs.items()),
    )
    window = Window.partitionBy("doc_id", "text_hash", "kind").orderBy("number")
    spans_df = (
        df.repartition("doc_id")
        .distinct()
        .withColumn("end", F.sum(F.col("gap") + F.col("size")).over(window))
    )
    return spans_df.select(
        "doc_id", "kind", (F.col("end") - F.col("size")).alias("start"), "end", *exprs
    )


def fit_span_models(candidates: DataFrame) -> dict[str, LabelModel]:
    """Fit one label model per kind, including labeler reliabilities, from counts over all ``candidates``."""
    rows_by_kind = defaultdict(list)
    for kind, *row in (
        candidates.groupBy("kind", *LABELERS, *FEATURES).count().collect()
    ):
        rows_by_kind[kind].append(row)
    models = {}
    for kind, rows in rows_by_kind.items():
        votes, features, counts = np.split(
            np.array(sorted(rows)), [len(LABELERS), -1], axis=1
        )
        one_hot = [
            np.eye(cardinality)[column]
            for cardinality, column in zip(FEATURES.values(), features.T)
        ]
        models[kind] = fit_label_model(votes, np.hstack(one_hot), counts.ravel())
    return models


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def score_spans(candidates: DataFrame, models: Mapping[str, LabelModel]) -> DataFrame:
    """Add a ``score`` column to ``candidates`` with the probability that each span is PII."""
    cardinalities = dict.fromkeys(LABELERS, 3) | FEATURES
    offsets = np.cumsum([0, *cardinalities.values()]).tolist()
    rows = [
        {"kind": kind, "terms": [*model.evidence.ravel(), *model.weights]}
        for kind, model in models.items()
    ]
    terms_df = literal_table(
        candidates.sparkSession, rows, "kind string, terms array<double>"
    )
    log_odds = sum(
        F.get("terms", F.col(name) + offset)
        for name, offset in zip(cardinalities, offsets)
    )
    return (
        candidates.join(F.broadcast(terms_df), "kind")
        .withColumn("score", _sigmoid(log_odds))
        .drop("terms")
    )


def _logit(probability: Column) -> Column:
    return F.log((probability + 1e-9) / (1 - probability + 1e-9))


def classify_spans(scored_df: DataFrame) -> DataFrame:
    """Add ``word_score`` from a logistic classifier on :data:`WORD_FEATURES`, trained on every span's ``score``.

    Features are fitted stagewise, each to the residual of the previous ones, so correlated words are not double
    counted. Each feature needs one aggregation over all spans, and the weights are never collected.
    """
    df = scored_df.withColumns({"log_odds": F.lit(0.0), "bias": F.lit(0)})
    predicted = _sigmoid(F.col("log_odds"))
    for name in ("bias", *WORD_FEATURES):
        expected = F.avg(predicted)
        pseudo_count = 0 if name == "bias" else _NEUTRAL_SPANS
        observed = (F.sum("score") + pseudo_count * expected) / (
            F.count("*") + pseudo_count
        )
        weights_df = scratch_table(
            df.groupBy("kind", name).agg(
                (_logit(observed) - _logit(expected)).alias("weight")
            )
        )
        weighted_df = df.join(F.broadcast(weights_df), ["kind", name])
        df = weighted_df.withColumn(
            "log_odds", F.col("log_odds") + F.col("weight")
        ).drop("weight")
    return df.select(*scored_df.columns, predicted.alias("word_score"))


def detect_pii_spans(
    docs: DataFrame, kinds: Sequence[PiiKind] = PII_KINDS, threshold: float = 0.5
) -> DataFrame:
    """Return spans with ``score`` at least ``threshold``, plus all well-formed base-kind spans, flagged as ``base``.

    The other columns are ``doc_id``, ``kind``, ``start`` and ``end`` (code points, end exclusive). The spans of a kind
    are its leftmost non-overlapping matches. Null and empty texts yield no spans, and duplicate rows yield theirs once.
    The final classifier can raise the score of a span with no negative votes. The texts are read once, and only
    votes, hashed words and positions are shuffled or stored.
    """
    candidates = scratch_table(labelled_candidates(docs, kinds))
    is_base = F.col("kind").isin([kind.name for kind in kinds if kind.base]) & (
        F.col("format") == FOR
    )
    classified_df = classify_spans(score_spans(candidates, fit_span_models(candidates)))
    has_negative_vote = F.array_contains(F.array(*LABELERS), AGAINST)
    scored_df = classified_df.withColumn(
        "score", F.greatest("score", F.when(~has_negative_vote, F.col("word_score")))
    )
    return scored_df.filter(is_base | (F.col("score") >= threshold)).select(
        "doc_id", "kind", "start", "end", "score", is_base.alias("base")
    )
