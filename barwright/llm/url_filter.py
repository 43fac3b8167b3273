"""URL allowlist and blocklist filtering using only DataFrame functions, without a join."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwright.llm.bloom import BloomCascade
from barwright.llm.corpus import ascii_lower
from barwright.llm.lookups import LookupTable
from barwright.runtime import scratch_table

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"

# Larger rule sets are applied in batches of about this size, which keeps each Bloom cascade under roughly 20 MB.
RULES_PER_PART = 2_000_000


def _parse_urls(pages: DataFrame) -> DataFrame:
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    return pages.select(
        "page_id",
        ascii_lower(F.regexp_extract(url, _HOST_AND_PATH, 1)).alias("host"),
        F.regexp_extract(url, _HOST_AND_PATH, 2).alias("path"),
    )


def _prepare_rules(rules: DataFrame) -> DataFrame:
    host = ascii_lower(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    is_valid = (
        host.rlike(r"\A[^/]+\z")
        & ((path == "") | path.startswith("/"))
        & F.col("verdict").isin("allow", "block")
    )
    valid_rules = rules.filter(is_valid).select(
        host.alias("host"), path.alias("path"), "verdict"
    )
    return valid_rules.withColumn("key", F.concat("host", "path"))


def _precedence(key: Column) -> Column:
    return F.struct(
        F.length(key), F.length(F.substring_index(key, "/", 1)), key.alias("key")
    )


def _with_keys(rows: DataFrame, keys: Column) -> DataFrame:
    """Set ``keys`` via ``explode`` so the optimizer cannot collapse all steps into one slow-to-plan expression."""
    return rows.withColumn("keys", F.explode(F.array(keys)))


def _apply_rule_block(urls: DataFrame, count: int, rules: DataFrame) -> DataFrame:
    """Update ``rule`` and ``verdict`` wherever one of ``rules`` takes precedence. ``count`` is the number of ``urls``.

    Host suffixes are looked up first, and path prefixes only for the suffixes that have a rule. The cost per URL
    therefore depends on its length, not on the number or variety of rules.
    """
    max_depth, path_lengths = rules.select(
        F.max(F.size(F.split("host", r"\."))), F.collect_set(F.length("path"))
    ).first()
    if not max_depth:
        return urls

    def with_matching_keys(
        rows: DataFrame, candidates: Column, rule_keys: DataFrame, keys_per_url: int
    ) -> DataFrame:
        candidates_df = _with_keys(rows, candidates)
        universe = candidates_df.select(F.explode_outer("keys").alias("key"))
        return _with_keys(
            candidates_df,
            F.filter(
                "keys",
                BloomCascade.of(rule_keys, universe, count * keys_per_url).contains,
            ),
        )

    def append_path_prefixes(host: Column) -> Column:
        prefix_lengths = F.filter(
            F.lit(sorted(path_lengths)), lambda length: length <= F.length("path")
        )
        return F.transform(
            prefix_lengths, lambda length: F.concat(host, F.left("path", length))
        )

    depths = F.sequence(F.lit(1), F.size(F.split("host", r"\.", max_depth)))
    suffixes = F.transform(
        depths,
        lambda depth: F.call_function(
            "substring_index", F.col("host"), F.lit("."), -depth
        ),
    )
    host_matches = with_matching_keys(
        urls, suffixes, rules.select(F.col("host").alias("key")), max_depth
    )
    rule_matches = with_matching_keys(
        host_matches,
        F.flatten(F.transform("keys", append_path_prefixes)),
        rules,
        len(path_lengths),
    )
    blocklist = BloomCascade.of(rules.filter(F.col("verdict") == "block"), rules)

    best_rule = F.col("best")
    previous_rule = F.col("rule")
    ranked_keys = F.transform(F.concat("keys", F.array(previous_rule)), _precedence)
    resolved = rule_matches.withColumn("best", F.array_max(ranked_keys)["key"])
    verdict = F.when(best_rule.eqNullSafe(previous_rule), F.col("verdict")).when(
        blocklist.contains(best_rule), "block"
    )
    return resolved.withColumns(
        {"rule": best_rule, "verdict": verdict.otherwise("allow")}
    ).drop("best", "keys")


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, the best matching ``rule`` and the ``verdict`` for each page's ``url``.

    ``rules`` has ``host``, ``path`` and a ``verdict`` of ``allow`` or ``block``. A rule matches its host and all
    subdomains when its path is a prefix of the URL's path. The longest match wins, with ties broken by longer host
    and then in favour of ``block``. If no rule matches, ``rule`` is null and the verdict is ``default``.

    Bloom filter cascades built over the keys of all input pages give exact membership tests for hosts with rules,
    rule keys and block rules. The ``url`` column is scanned three times per batch of :data:`RULES_PER_PART` rules.
    Pages are never shuffled and must not change between scans.

    A URL that is null or lacks ``://`` has an empty host and path. Every row gets a verdict, including duplicates and
    rows with a null id. A rule with a null path covers its whole host. Rules with no host or verdict, or with a
    non-empty path that does not start with ``/``, are ignored.
    """
    valid_rules = LookupTable(_prepare_rules(rules))
    count = pages.count()
    result = _parse_urls(pages).withColumns(
        {"rule": F.lit(None).cast("string"), "verdict": F.lit(default)}
    )
    n_batches = math.ceil(valid_rules.size / RULES_PER_PART)
    for batch in range(n_batches):
        batch_rules = valid_rules.table.filter(
            F.pmod(F.xxhash64("key"), F.lit(n_batches)) == batch
        )
        result = _apply_rule_block(
            scratch_table(result) if batch else result, count, batch_rules
        )
    return result
