"""Secret scanning that classifies candidates by how many owners share them.

A live credential belongs to a single owner. A value shared by many owners was copied from documentation or a test.
"""

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwright.llm.corpus import map_texts
from barwright.operators.joins import salted_join
from barwright.runtime import scratch_table


@dataclass(frozen=True)
class Detector:
    """Regex-based secret detector that yields leftmost non-overlapping matches.

    The secret is the capture group if there is one, otherwise the whole match. ``shortest`` is its minimum length.
    Where ``pattern`` fails but ``dead_end`` matches, the search skips that match instead of retrying at each offset.
    """

    pattern: str
    shortest: int = 1
    dead_end: str | None = None

    def matches(self, text: str) -> Iterator[re.Match]:
        pattern = (
            f"{self.pattern}|(?P<dead_end>{self.dead_end})"
            if self.dead_end
            else self.pattern
        )
        return (
            match
            for match in re.finditer(pattern, text, re.ASCII)
            if match.lastgroup != "dead_end"
        )


# Credential patterns: assignments, cloud access key ids and long hex keys, followed by other well-known formats.
DETECTORS = {
    "assign": Detector(
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": Detector(r"AKIA[A-Z0-9]{16,}"),
    "hex": Detector(r"[0-9a-f]{24,}"),
    "vendor": Detector(
        r"\b(?:gh[pousr]_|glpat-|xox[abprs]-|[sr]k_live_|AIza)[A-Za-z0-9_-]{20,}"
    ),
    "jwt": Detector(
        r"\beyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{16,}", dead_end=r"\beyJ[\w-]*"
    ),
    "bearer": Detector(r"Bearer ([A-Za-z0-9+/_.=-]{20,})"),
    "url": Detector(r"://[^\x00-\x20:/@]+:([^\x00-\x20:/@]{6,})@"),
    "private_key": Detector(
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----([A-Za-z0-9+/=\t\n\r ]{32,})-----END [A-Z ]+-----"
    ),
}
BASE_KINDS = ("assign", "access", "hex")

# Substrings that mark a value as a placeholder.
_PLACEHOLDER = re.compile(
    r"example|sample|dummy|changeme|placeholder|redacted|your[_-]|x{6}|123456",
    re.IGNORECASE,
)
_ANY_CANDIDATE = "|".join(detector.pattern for detector in DETECTORS.values())
_CANDIDATE_SCHEMA = "kind string, start long, end long, digest binary, entropy double, placeholder boolean"


def entropy(value: str) -> float:
    """Return the Shannon entropy of ``value`` in bits per character."""
    return sum(
        count * math.log2(len(value) / count) for count in Counter(value).values()
    ) / len(value)


def _find_candidates(chunk: list[str]) -> Iterator[tuple]:
    # Prefilter with one combined regex, which rules out most texts much faster than running each pattern separately.
    has_candidate = pc.match_substring_regex(
        pa.array(chunk, pa.large_string()), _ANY_CANDIDATE
    )
    for position in pc.indices_nonzero(has_candidate).to_pylist():
        for kind, detector in DETECTORS.items():
            for match in detector.matches(chunk[position]):
                value = "".join(match[match.lastindex or 0].split())
                if len(value) >= detector.shortest:
                    digest = hashlib.sha256(value.encode()).digest()
                    yield position, kind, *match.span(), digest, entropy(value), bool(
                        _PLACEHOLDER.search(value)
                    )


def count_repos_and_owners(candidates: DataFrame) -> DataFrame:
    """Count the distinct repositories and owners for each ``digest``.

    All three steps partially aggregate before their shuffle, so no single task receives every row of a hot key.
    """
    distinct_repos = candidates.select("digest", "owner", "repository").distinct()
    by_owner = distinct_repos.groupBy("digest", "owner").agg(
        F.count("*").alias("repositories")
    )
    return by_owner.groupBy("digest").agg(
        F.sum("repositories").alias("n_repositories"), F.count("*").alias("n_owners")
    )


def detect_secret_spans(
    docs: DataFrame,
    owner: str,
    repository: str,
    example_owners: int = 3,
    min_entropy: float = 3.0,
) -> DataFrame:
    """Find candidate secrets and classify them by their distribution over the ``owner`` and ``repository`` columns.

    ``verdict`` is ``example`` if at least ``example_owners`` owners share the value. Otherwise it is ``placeholder`` if
    the value matches a placeholder pattern or its entropy is below ``min_entropy`` bits per character. Anything else
    is ``live``, no matter how many of one owner's repositories contain it. The other columns are ``doc_id``, ``kind``,
    ``start`` and ``end`` (code points, end exclusive), ``secret_sha256``, ``n_repositories`` and ``n_owners``. The
    plaintext value never leaves the task that finds it.

    Null and empty texts produce no spans. Null owners count as a single owner, and an owner's null repositories as a
    single repository. Duplicate rows produce duplicate spans but do not affect the counts.
    """
    source_cols = F.col(owner).alias("owner"), F.col(repository).alias("repository")
    candidates = scratch_table(
        map_texts(docs, lambda: _find_candidates, _CANDIDATE_SCHEMA, *source_cols)
    )
    verdict = (
        F.when(F.col("n_owners") >= example_owners, "example")
        .when(F.col("placeholder") | (F.col("entropy") < min_entropy), "placeholder")
        .otherwise("live")
    )
    return salted_join(
        candidates, count_repos_and_owners(candidates), ["digest"], spread_by="doc_id"
    ).select(
        "doc_id",
        "kind",
        "start",
        "end",
        F.lower(F.hex("digest")).alias("secret_sha256"),
        "n_repositories",
        "n_owners",
        verdict.alias("verdict"),
    )
