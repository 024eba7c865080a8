"""DataFrame utilities shared by the corpus operators."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tradestream.llm.texts import find_run_starts
from tradestream.session import temporary_settings
from tradestream.storage import materialize

BatchTransform = Callable[[pa.Array], Sequence]

SLICE_SIZE = 1 << 20
ROW_KEY = ("doc_id", "text_hash")

_SUM_CHUNK = 1 << 10


def row_key() -> list[Column]:
    """Return a composite key that distinguishes documents even with null or duplicate ids."""
    return [
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    ]


def hint_hash_join(df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join for a table that grows with the corpus, to avoid sorting texts."""
    return df.hint("shuffle_hash")


def join_on_row_key(docs: DataFrame, annotations: DataFrame) -> DataFrame:
    """Left join ``docs`` to ``annotations``, which must have at most one row per `ROW_KEY`.

    The added columns replace any with the same names and are null for unmatched documents.
    """
    added_cols = [name for name in annotations.columns if name not in ROW_KEY]
    # Hash before the join so the text column can be pruned from the shuffle when it is unused.
    doc_keys = [f"_own_{name}" for name in ROW_KEY]
    keyed_docs = (
        docs.drop(*added_cols).withColumns(dict(zip(doc_keys, row_key()))).alias("doc")
    )
    conditions = [
        F.col(doc_key).eqNullSafe(F.col(f"fact.{name}"))
        for doc_key, name in zip(doc_keys, ROW_KEY)
    ]
    joined = keyed_docs.join(annotations.alias("fact"), conditions, "left")
    return joined.select("doc.*", *(f"fact.{name}" for name in added_cols)).drop(
        *doc_keys
    )


def drop_flagged(
    docs: DataFrame, add_flag: Callable[[DataFrame], DataFrame], flag_col: str
) -> DataFrame:
    """Drop the rows for which ``add_flag`` sets ``flag_col``, preserving the original columns."""
    packed = docs.select(
        "doc_id", "text", F.struct("*").dropFields("text").alias("rest")
    )
    return (
        add_flag(packed)
        .where(~F.col(flag_col))
        .select("rest.*", "text")
        .to(docs.schema)
    )


def checkpoint_step(
    df: DataFrame, name: str, partition_by: Sequence[str] = ()
) -> tuple[DataFrame, int]:
    """Write ``df`` to shared storage and clean up its shuffle files; return it and its row count."""
    cleanup_conf = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    with temporary_settings(df.sparkSession, cleanup_conf):
        return materialize(df, name, partition_by)


def arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = SLICE_SIZE
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of at most ``size`` bytes or elements of ``column``, plus one row.

    Task memory then scales with the largest row, regardless of the session's Arrow batch size.
    """
    for batch in batches:
        length_fn = (
            pc.list_value_length
            if pa.types.is_list(batch[column].type)
            else pc.binary_length
        )
        sizes = length_fn(batch[column]).fill_null(0).to_numpy().astype(np.int64)
        starts = find_run_starts((np.cumsum(sizes) - sizes) // size)
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)


def with_computed_columns(
    df: DataFrame, input_col: str, compute: BatchTransform, ddl: str
) -> DataFrame:
    """Add or replace the columns in ``ddl`` by applying ``compute`` to slices of ``input_col``."""
    added_schema = StructType.fromDDL(ddl)
    added_arrow_schema = to_arrow_schema(added_schema)
    df = df.drop(*added_schema.names)
    # `mapInArrow` treats dots in names as nested field access, so temporarily rename other columns.
    renamed_df = df.toDF(
        *(name if name == input_col else f"_{n}" for n, name in enumerate(df.columns))
    )

    def append_columns(batches):
        for batch in slice_batches(batches, input_col):
            computed = pa.record_batch(
                list(compute(batch[input_col])), schema=added_arrow_schema
            )
            yield pa.record_batch(
                batch.columns + computed.columns,
                batch.schema.names + added_arrow_schema.names,
            )

    result_df = renamed_df.mapInArrow(
        append_columns, StructType(renamed_df.schema.fields + added_schema.fields)
    )
    return result_df.toDF(*df.columns, *added_schema.names)


def with_text_columns(docs: DataFrame, compute: BatchTransform, ddl: str) -> DataFrame:
    """Apply `with_computed_columns` to the ``text`` column, cast to string."""
    return with_computed_columns(
        docs.withColumn("text", F.col("text").cast("string")), "text", compute, ddl
    )


def sum_over_texts(
    docs: DataFrame,
    shape: tuple[int, ...],
    accumulate: Callable[[np.ndarray, pa.Array], None],
) -> np.ndarray:
    """Aggregate all texts into an array of fixed ``shape`` using ``accumulate(array, texts)``.

    Each task computes a partial sum. These are merged chunk by chunk on the executors, so the
    driver collects a single array regardless of the number of tasks.
    """
    ddl = "start long, chunk binary"
    schema = arrow_schema(ddl)

    def to_record_batch(chunks: dict[int, np.ndarray]) -> pa.RecordBatch:
        nonzero = {
            start: chunk.tobytes() for start, chunk in chunks.items() if chunk.any()
        }
        return pa.record_batch([list(nonzero), list(nonzero.values())], schema=schema)

    def sum_partition(batches):
        total = np.zeros(shape)
        for batch in slice_batches(batches):
            accumulate(total, batch["text"])
        flat = total.ravel()
        yield to_record_batch(
            {i: flat[i : i + _SUM_CHUNK] for i in range(0, flat.size, _SUM_CHUNK)}
        )

    def merge_partial_sums(batches):
        totals = {}
        for batch in batches:
            for start, chunk in zip(batch["start"].to_pylist(), batch["chunk"]):
                totals[start] = totals.get(start, 0) + np.frombuffer(chunk.as_py())
        yield to_record_batch(totals)

    partial_sums = docs.select(F.col("text").cast("string").alias("text")).mapInArrow(
        sum_partition, ddl
    )
    result = np.zeros(shape)
    for start, chunk in (
        partial_sums.repartition("start").mapInArrow(merge_partial_sums, ddl).collect()
    ):
        result.ravel()[start : start + _SUM_CHUNK] = np.frombuffer(chunk)
    return result


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Sample at most ``max_rows`` rows of ``(doc_id, label, text)`` by a hash of the id.

    Null ids and null or negative labels are excluded. Rows are deduplicated by id, keeping the
    maximum label and the maximum text. Ids are sampled first, so only sampled texts are shuffled.
    """
    sampled_labels = (
        labels.where(F.col(label_col).cast("int") >= 0)
        .groupBy("doc_id")
        .agg(F.max(F.col(label_col).cast("int")).alias("label"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    return (
        docs.select("doc_id", F.col("text").cast("string").alias("text"))
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
    )
