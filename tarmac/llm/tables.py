"""Intermediate tables in the folder that all executors share, and their rows by part."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tarmac.session import run_folder


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` under the session's shared work folder and read it back.

    This cuts lineage in a way that outlives lost executors, and gives the
    planner the table's real size.
    """
    path = run_folder(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def by_part(batches):
    """The rows of each ``part``, from batches sorted by it."""
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if held is None else pa.concat_tables([held, table])
        part = table.column("part").to_numpy()
        cuts = np.concatenate([[0], np.flatnonzero(part[1:] != part[:-1]) + 1, [len(part)]])
        for a, b in zip(cuts[:-2], cuts[1:-1]):
            yield table.slice(a, b - a)
        held = table.slice(cuts[-2])
    if held is not None and len(held):
        yield held
