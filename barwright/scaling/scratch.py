"""Temporary storage for intermediate results in the cluster's shared checkpoint directory."""

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession

from barwright.locations import Location
from barwright.session import default_settings


class _ThreadLocalScopes:
    """Tracks the ``innermost`` active scratch scope of each thread."""

    def __init__(self) -> None:
        self.innermost: ContextVar[ExitStack | None] = ContextVar(
            "scratch_scope", default=None
        )

    def __reduce__(self) -> tuple:
        """Pickle without active scopes, since task closures are serialized with the globals they reference."""
        return type(self), ()


_scopes = _ThreadLocalScopes()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created inside the block on exit, even if it raises.

    Data that must outlive the block has to be written to a folder created outside it. Scopes can be
    nested and are not shared between jobs running concurrently in their own threads.
    """
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(
            _scopes.innermost.reset, _scopes.innermost.set(cleanup_stack)
        )
        yield


def scratch_folder(spark: SparkSession, label: str) -> Location:
    """Return a new folder, accessible to all executors, that lasts until its scope or the application ends.

    The folder is under ``spark.checkpoint.dir``, which may be unset only in local mode.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = f"file:{tempfile.gettempdir()}"
    return Location(spark, checkpoint_dir).temporary_child(
        f"barwright-{label}", _scopes.innermost.get()
    )


def materialize(rows: DataFrame, folder: Location | None = None) -> DataFrame:
    """Write rows to shared storage and read them back.

    This truncates the lineage in a way that survives executor loss. It also enables downstream column
    pruning, gives the optimizer the actual size instead of an estimate, and frees upstream shuffle
    files immediately.
    """
    spark = rows.sparkSession
    path = ((folder or scratch_folder(spark, "step")) / "rows").path
    with default_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    ):
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_and_count(
    rows: DataFrame, condition: Column | None = None, folder: Location | None = None
) -> tuple[DataFrame, int]:
    """Materialize all rows and return them with a count of those matching ``condition`` (all by default)."""
    materialized = materialize(rows, folder)
    return (
        materialized,
        (materialized if condition is None else materialized.filter(condition)).count(),
    )
