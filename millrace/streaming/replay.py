"""Backfill a streaming job by replaying a stored table in a given order.

The table is copied into one directory per step, because its files are not in replay order. For
tables whose files are already ordered, `sources.tables.read_stream` streams them without a copy.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame

from millrace.functions.columns import named_columns
from millrace.operators.joins import skew_safe_join
from millrace.operators.ordered import RunningAggregate, with_running_aggregates
from millrace.sources.tables import read_file_stream
from millrace.storage.files import FileSystem
from millrace.streaming.job import StreamJob

DEFAULT_STEP_ROWS = 10_000_000
MIN_STEPS = 3

# Bounds the size of the quantile sketch used for step boundaries. Past this limit, steps get larger instead.
_MAX_STEPS = 1 << 16


def replay(
    job: StreamJob, df: DataFrame, order_expr: str, step_rows: int | None = None
) -> DataFrame:
    """Split `df` with `assign_steps`, stream every step through `job`, and return the job's result."""
    run_remaining_steps(run_steps(job, assign_steps(df, order_expr, step_rows)))
    return job.read()


def run_remaining_steps(steps: Iterator[int]) -> None:
    """Exhaust an iterator returned by `run_steps`."""
    for _ in steps:
        pass


def assign_steps(
    df: DataFrame, order_expr: str, step_rows: int | None = None
) -> DataFrame:
    """Add a `step` column that splits `df` into ranges of the numeric SQL expression `order_expr`.

    Each step has about `step_rows` rows, and rows with equal values share a step. By default there
    are at least `MIN_STEPS` steps, each with at most about `DEFAULT_STEP_ROWS` rows.
    """
    count = df.count()
    num_steps = min(
        (
            -(-count // step_rows)
            if step_rows
            else max(-(-count // DEFAULT_STEP_ROWS), MIN_STEPS)
        ),
        _MAX_STEPS,
    )
    quantiles = ", ".join(f"{step / num_steps}D" for step in range(1, num_steps))
    boundaries_expr = f"approx_percentile({order_expr}, array({quantiles}), {max(1000, 10 * num_steps)})"
    boundaries = (
        df.selectExpr(boundaries_expr).first()[0] if count and quantiles else []
    )
    strides = ", ".join(
        str(1 << bit) for bit in range(len(boundaries).bit_length(), -1, -1)
    )
    bisect_expr = f"""aggregate(array({strides}), 0, (passed, stride) ->
        if(get(from_json('{boundaries}', 'array<bigint>'), passed + stride - 1) < _position, passed + stride, passed))"""
    return df.selectExpr("*", f"{order_expr} AS _position").selectExpr(
        "* EXCEPT (_position)", f"{bisect_expr} AS step"
    )


def assign_steps_by_batch(records: DataFrame, max_records: int) -> DataFrame:
    """Add a `step` column that groups whole batches, ordered by their minimum `seq`.

    A step holds at most `max_records` records or a single batch. Batches are bucketed by their start
    offset. The bucket width is `max_records` minus the most that a batch can overflow its bucket, and
    a batch larger than half of `max_records` gets its own step.
    """
    if max_records < 1:
        raise ValueError(f"a step must hold at least one record, not {max_records}")
    batch_sizes = records.groupBy("batch_no").agg(
        *named_columns(
            first_seq="min(seq)",
            size="count(*)",
            is_large=f"int(2 * count(*) > {max_records})",
        )
    )
    prefix_sums = {
        "start": RunningAggregate("sum", "size"),
        "large_before": RunningAggregate("sum", "is_large"),
    }
    offsets = with_running_aggregates(
        batch_sizes, [], ["first_seq", "batch_no"], prefix_sums
    )
    max_overflow = offsets.selectExpr(
        "coalesce(max(if(is_large = 1, 0, size - 1)), 0)"
    ).first()[0]
    steps = offsets.select(
        "batch_no",
        *named_columns(
            step=f"start div {max_records - max_overflow} + 2 * large_before + is_large"
        ),
    )
    return skew_safe_join(records, steps, ["batch_no"]).select(*records.columns, "step")


def run_steps(job: StreamJob, df_with_steps: DataFrame) -> Iterator[int]:
    """Stream rows through `job` in `step` order, yielding each step number as it completes.

    The stream stops after every step and resumes from its checkpoint. Steps are staged in the job's
    folder under a digest of the rows, so a rerun with the same rows resumes where the previous run
    stopped, or is a no-op if that run finished. A run deletes the files it staged as it processes them.
    """
    spark = df_with_steps.sparkSession
    df = df_with_steps.drop("step")
    fs = FileSystem(spark, job.home)
    digest = df.selectExpr(
        "md5(concat_ws(' ', count(*), sum(cast(xxhash64(*) AS decimal(20)))))"
    ).first()[0]
    staged_by_this_run = fs.write_once(
        f"held/{digest}", df_with_steps.write.partitionBy("step").parquet
    )

    fs.make_folder(inbox := f"{fs.root}/inbox")
    stream = read_file_stream(
        spark.readStream.schema(df.schema).format("parquet"), inbox
    )
    if fs.count(f"{inbox}/*"):
        job.catch_up(stream)
    pending_steps = {
        int(path.rpartition("=")[2]): path
        for path in fs.find(f"{fs.root}/held/{digest}/step=*")
    }
    for step, staged_path in sorted(pending_steps.items()):
        fs.move(staged_path, inbox_path := f"{inbox}/{digest}-{step}")
        job.catch_up(stream)
        if staged_by_this_run:
            fs.delete(inbox_path)
        yield step
