"""Pipeline that turns raw documents into packed training sequences."""

from pyspark.sql import DataFrame, SparkSession

from barwright.llm import stages
from barwright.runtime import materialize_with_cleanup

STAGES = [
    ("toxicity", stages.remove_toxic),
    ("exact_dedup", stages.remove_exact_copies),
    ("near_dedup", stages.remove_near_copies),
    ("decontamination", stages.remove_contaminated),
    ("packing", stages.pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is checkpointed as Parquet on shared storage, so losing an executor only recomputes part of one
    stage. Once the output is written, the stage's intermediate tables and the previous stage's output are deleted.
    """

    def run_stages(num_stages: int) -> DataFrame:
        if num_stages == 0:
            return stages.read_table(spark, sf_dir, "documents")
        _, stage = STAGES[num_stages - 1]
        return materialize_with_cleanup(
            lambda: stage(spark, run_stages(num_stages - 1), sf_dir)
        )

    return run_stages(len(STAGES))
