"""Write partitioned CSV directly from Spark tasks to a local or mounted file system.

On these file systems, Hadoop without its native library spawns a subprocess for every directory, file and checksum it
creates, and the driver commits the directories sequentially. With one partition per symbol, that overhead takes longer
than the job itself.
"""

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwright.sources.sinks import CSV_OPTIONS

# Spark's directory name for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Convert Arrow's formatting of whole numbers, NaN and infinity to Spark's, so readers still infer a floating-point type.
_FLOAT_FORMAT_REPLACEMENTS = {r"^(-?\d+)$": r"\1.0", "nan": "NaN", "inf": "Infinity"}


def staging_name(name: str) -> str:
    """Return the hidden name used for a directory until it is fully written."""
    return f".{name}.draft"


def _to_csv_line(*columns: Column) -> Column:
    # The writer quotes a first field that starts with the comment character. Commas are always quoted anyway, so using
    # one as the comment character avoids extra quoting.
    return F.to_csv(F.struct(*columns), CSV_OPTIONS | {"header": False, "comment": ","})


def _format_values(values: pa.Array) -> pa.Array:
    """Format floats with the fewest digits that round-trip exactly. Other types are returned unchanged."""
    if not pa.types.is_floating(values.type):
        return values
    text = values.cast(pa.string())
    needs_reformat = pc.invert(pc.greater(values, pc.floor(values))).fill_null(False)
    reformatted = text.filter(needs_reformat)
    for pattern, replacement in _FLOAT_FORMAT_REPLACEMENTS.items():
        reformatted = pc.replace_substring_regex(reformatted, pattern, replacement)
    return pc.replace_with_mask(text, needs_reformat, reformatted)


def _iter_csv_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, pa.Buffer]]:
    """For each run of equal keys in a batch's first column, yield the key and the other columns as CSV lines."""
    for keys, *columns in (batch.columns for batch in batches):
        string_columns = (
            _format_values(values).cast(pa.string()) for values in columns
        )
        lines = pc.binary_join_element_wise(
            *string_columns, ",", null_handling="replace"
        )
        runs = pc.run_end_encode(keys)
        chunks = pc.binary_join(
            pa.ListArray.from_arrays([0, *runs.run_ends.to_pylist()], lines), "\n"
        )
        yield from zip(runs.values.to_pylist(), (chunk.as_buffer() for chunk in chunks))


def write_partitioned_csv(df: DataFrame, key: str, output_dir: Path) -> None:
    """Write CSV in the same layout as ``partitionBy(key)``.

    Rows must be sorted by ``key`` within each Spark partition, and key values must be safe to use in directory names.
    ``output_dir`` must not exist and is committed atomically. A retried task overwrites its own files.
    """
    if output_dir.exists():
        raise FileExistsError(f"{output_dir} already exists")
    staging_dir = output_dir.with_name(staging_name(output_dir.name))
    dtypes = df.drop(key).dtypes
    ((header,),) = (
        df.sparkSession.sql("VALUES (1)")
        .select(_to_csv_line(*(F.lit(name) for name, _ in dtypes)))
        .collect()
    )

    def encode_field(name: str, dtype: str) -> Column:
        return (
            F.col(name)
            if dtype == "double"
            else F.when(F.isnotnull(name), _to_csv_line(F.col(name)))
        ).alias(name)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        context = TaskContext.get()
        for key_value, chunks in groupby(_iter_csv_chunks(batches), itemgetter(0)):
            attempt_path = (
                staging_dir
                / f"{key}={key_value or _NULL_PARTITION}"
                / f".attempt-{context.taskAttemptId()}"
            )
            attempt_path.parent.mkdir(exist_ok=True)
            with attempt_path.open("wb") as file:
                file.write(f"{header}\n".encode())
                for _, chunk in chunks:
                    file.writelines([chunk, b"\n"])
            attempt_path.replace(
                attempt_path.with_name(f"part-{context.partitionId():05d}.csv")
            )
        yield from ()

    encoded_df = df.select(key, *(encode_field(*column) for column in dtypes))
    staging_dir.mkdir(parents=True)
    encoded_df.mapInArrow(write_partition, "unused int").write.format("noop").mode(
        "append"
    ).save()
    (staging_dir / "_SUCCESS").touch()
    staging_dir.rename(output_dir)
