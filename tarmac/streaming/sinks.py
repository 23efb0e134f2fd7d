"""Idempotent per-batch writes for ``foreachBatch`` sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_batch(batch: DataFrame, batch_id: int, path: str) -> None:
    """Write a micro-batch as its own partition ``batch_id`` of the table at ``path``.

    A batch replayed after a failure replaces its earlier attempt instead of
    adding to it. Nothing that earlier batches wrote is read.
    """
    overwrite_snapshot(batch, f"{path.rstrip('/')}/batch_id={batch_id}")


def overwrite_snapshot(batch: DataFrame, path: str) -> None:
    """Replace the published table with a complete snapshot."""
    batch.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(path)
