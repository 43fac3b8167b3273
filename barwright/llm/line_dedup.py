"""Remove boilerplate lines shared by many documents, such as menus and footers, using counts kept across batches."""

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwright.llm import lookups
from barwright.llm.corpus import map_texts
from barwright.operators.joins import find_skewed_keys, salted_join
from barwright.runtime import scratch_table
from barwright.sources.bucketed import BucketSpec
from barwright.sources.versioned import Transaction, VersionedTables

_RUN_SCHEMA = "hash binary, documents long"

# Number of documents per salt value when a common line is spread across tasks.
_DOCUMENTS_PER_SALT = 500


def line_hashes(docs: DataFrame) -> DataFrame:
    """Return one row per ``doc_id`` and 128-bit line ``hash``, with the matching line numbers in ``lines``.

    Lines are normalized before hashing by trimming ASCII whitespace and lowercasing A-Z. Blank lines are skipped.
    """

    def hash_lines(chunk: list[str]) -> Iterator[tuple]:
        for position, text in enumerate(chunk):
            lines_by_hash = defaultdict(list)
            for line_number, line in enumerate(text.encode().lower().split(b"\n")):
                if normalized := line.strip():
                    lines_by_hash[xxhash.xxh3_128_digest(normalized)].append(
                        line_number
                    )
            for entry in lines_by_hash.items():
                yield position, *entry

    return map_texts(docs, lambda: hash_lines, "hash binary, lines array<int>")


class LineCountStore:
    """An LSM-style store under ``path`` that counts the ``documents`` containing each line ``hash``.

    A run is an immutable table that is bucketed and sorted by hash. Each batch adds a run to level 0, and once a level
    has ``fanout`` runs they are compacted into one run at the next level. Both the rewrites per hash and the runs read
    per batch are therefore logarithmic, and runs are never shuffled. A hash is *common* once it appears in at least
    ``min_docs`` documents; after a single run reaches that count, later batches skip the hash.

    ``min_docs`` and ``buckets`` (default: one per shuffle partition) are fixed by the first batch. Compacted runs stay
    on disk for existing readers. Only one writer at a time is supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        min_docs: int,
        fanout: int = 3,
        buckets: int | None = None,
    ):
        self.spark = spark
        self.min_docs = min_docs
        self.fanout = fanout
        self._tables = VersionedTables(spark, path)
        metadata = self._tables.notes()
        if fanout < 2 or metadata.get("min_docs", min_docs) != min_docs:
            raise ValueError(
                "It takes a fanout of at least 2, and the min_docs that the runs were started with"
            )
        num_buckets = (
            metadata.get("buckets")
            or buckets
            or int(spark.conf.get("spark.sql.shuffle.partitions"))
        )
        self._buckets = BucketSpec("hash", num_buckets)

    def levels(self) -> list[list[DataFrame]]:
        """Return the current runs at each level."""
        versions_by_level = self._tables.notes().get("levels", [])
        return [
            [self._run(level, version) for version in versions]
            for level, versions in enumerate(versions_by_level)
        ]

    def unsettled(self, hashes: DataFrame) -> DataFrame:
        """Count a batch's :func:`line_hashes`, using merge anti-joins to exclude those already common in any run."""
        counts = self._buckets.arrange(
            hashes.groupBy("hash").agg(F.count("*").alias("documents"))
        )
        for run in sum(self.levels(), []):
            counts = lookups.anti_join_groups(
                counts,
                run.filter(F.col("documents") >= self.min_docs),
                "hash",
                "documents",
            )
        return counts

    def add(self, hashes: DataFrame, label: str) -> None:
        """Atomically add the :func:`line_hashes` of new documents. Does nothing if ``label`` is already committed."""
        txn_name = hashlib.sha256(label.encode()).hexdigest()
        if self._tables.version_of(txn_name) is None:
            with self._tables.change(txn_name) as txn:
                txn.notes.update(min_docs=self.min_docs, buckets=self._buckets.count)
                self._place(txn, 0, self.unsettled(hashes))

    def common(self) -> DataFrame:
        """Return the ``hash`` of each line that appears in at least ``min_docs`` documents across all batches."""
        runs = sum(self.levels(), []) or [self.spark.createDataFrame([], _RUN_SCHEMA)]
        return (
            self._merged(runs)
            .filter(F.col("documents") >= self.min_docs)
            .select("hash")
        )

    def _run(self, level: int, version: int) -> DataFrame:
        return self._buckets.read(
            self.spark,
            self._tables.folder.path(f"level_{level}/version={version}"),
            _RUN_SCHEMA,
        )

    def _merged(self, runs: list[DataFrame]) -> DataFrame:
        return self._buckets.merge(runs, F.sum("documents").alias("documents"))

    def _place(self, txn: Transaction, level: int, run: DataFrame) -> None:
        self._buckets.write(run, txn.path(f"level_{level}"))
        levels = txn.notes.setdefault("levels", [])
        if level == len(levels):
            levels.append([])
        levels[level].append(txn.version)
        if len(levels[level]) >= self.fanout:
            to_compact, levels[level] = levels[level], []
            self._place(
                txn,
                level + 1,
                self._merged([self._run(level, version) for version in to_compact]),
            )


def _remove_lines(docs: DataFrame, lines_to_drop: DataFrame) -> DataFrame:
    """Remove the given lines, broadcasting their numbers if there are few and shuffling the texts once otherwise."""
    line_numbers = scratch_table(
        lines_to_drop.groupBy("doc_id").agg(
            F.flatten(F.collect_list("lines")).alias("dropped")
        )
    )
    if (
        line_numbers.select(F.sum(F.size("dropped"))).first()[0] or 0
    ) <= lookups.BROADCAST_ROWS:
        line_numbers = F.broadcast(line_numbers)
    joined = docs.join(line_numbers, "doc_id", "left").select(
        "doc_id",
        F.split("text", "\n").alias("lines"),
        F.sort_array(F.coalesce("dropped", F.array())).alias("dropped"),
    )
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "dropped"
    )
    return joined.select(
        "doc_id",
        F.concat_ws(
            "\n", F.transform(retained_indices, lambda index: F.get("lines", index))
        ).alias("text"),
        F.size("lines").cast("long").alias("n_lines"),
        F.size("dropped").cast("long").alias("n_dropped"),
        "dropped",
    )


def drop_common_lines(
    docs: DataFrame, store: LineCountStore, label: str, batches: int = 4
) -> DataFrame:
    """Add the documents to ``store``, then remove every line that is now common from each of them.

    Documents are added under ``label`` in the given number of ``batches``, which bounds each shuffle and lets an
    interrupted job resume from its current batch. Rerunning with the same label and batch count is idempotent.

    The output columns are ``doc_id``, the remaining ``text``, the original ``n_lines``, ``n_dropped``, and the
    zero-based numbers of the ``dropped`` lines. Texts are split on line feeds; a null or empty text is one empty line,
    and blank lines are always kept. A line repeated within a document counts once. Duplicate rows also count once and
    produce a single output row.
    """
    deduped_docs = lookups.dedupe_texts(docs)
    hashes = scratch_table(line_hashes(deduped_docs))
    batch_col = F.pmod(F.xxhash64("doc_id"), F.lit(batches))
    for batch_id in range(batches):
        store.add(
            hashes.filter(batch_col == batch_id), f"{label}: {batch_id} of {batches}"
        )
    skewed_keys = find_skewed_keys(hashes, ["hash"], _DOCUMENTS_PER_SALT)
    return _remove_lines(
        deduped_docs,
        salted_join(
            hashes, store.common(), ["hash"], spread_by="doc_id", hot=skewed_keys
        ),
    )
