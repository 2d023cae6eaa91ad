"""Working space in the shared folder that the cluster names in `spark.checkpoint.dir`."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession

from tillhouse.runtime import files

_pending_cleanup_paths: ContextVar[list[str] | None] = ContextVar(
    "steps_to_remove", default=None
)
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master != "local" and not sc.master.startswith("local["):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under this application's scratch directory."""
    app_id = spark.sparkContext.applicationId
    return f"{_get_scratch_root(spark).rstrip('/')}/tillhouse-{app_id}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, session: SparkSession | None = None) -> DataFrame:
    """Write a DataFrame to the scratch directory as Parquet and read it back, so it is computed only once.

    This truncates the lineage and survives executor loss. Unlike a checkpoint, it also gives the
    planner accurate size statistics and allows column pruning downstream.
    The result is read in the DataFrame's own session unless another `session` is given.
    """
    spark = session or rows.sparkSession
    path = new_scratch_path(spark, "step")
    rows.write.parquet(path)
    if (cleanup_paths := _pending_cleanup_paths.get()) is not None:
        cleanup_paths.append(path)
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    _materialized_paths[materialized_df] = path
    return materialized_df


def release_materialized(*dfs: DataFrame | None) -> None:
    """Delete the scratch directories backing these DataFrames. Call only once nothing reads them any more.

    Arguments that were not returned by `materialize` are ignored.
    """
    for df in dfs:
        if df is not None and (path := _materialized_paths.pop(df, None)):
            _delete_folder(df.sparkSession, path)


def _delete_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = files.get_filesystem_and_path(spark, path)
    fs.delete(hadoop_path, True)


def materialize_with_metrics(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Materialize a DataFrame and return it with a dict of the aggregates computed over it."""
    materialized_df = materialize(rows)
    return (
        materialized_df,
        materialized_df.agg(*(expr.alias(name) for name, expr in aggregates.items()))
        .first()
        .asDict(),
    )


@contextmanager
def temporary_steps(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch directories that `materialize` created inside the block.

    Wrap work whose results are written elsewhere; DataFrames materialized inside are unusable afterwards.
    """
    cleanup_paths: list[str] = []
    token = _pending_cleanup_paths.set(cleanup_paths)
    try:
        yield
    finally:
        _pending_cleanup_paths.reset(token)
        for path in cleanup_paths:
            _delete_folder(spark, path)


def materialize_result(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `build` and delete the intermediate results that it materialized."""
    caller_context = copy_context()
    with temporary_steps(spark):
        return caller_context.run(materialize, build())
