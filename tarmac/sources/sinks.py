"""Writers and readers for the published outputs.

Outputs are Parquet folders written with ``overwrite`` (a rerun replaces the
previous output), except the prediction log, which only grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators.flights import EVIDENCE_COLUMNS
from tarmac.sources.published import exists
from tarmac.sources.tables import LOG_SCHEMA

EVIDENCE_SCHEMA = ("grain string, carrier string, airport string, month int, flights bigint, "
                   "completed bigint, delayed bigint, cancelled bigint, diverted bigint, "
                   "delay_rate double, cancellation_rate double, diversion_rate double, "
                   "mean_arrival_delay double, mean_delay_when_late double, mean_distance double, "
                   "top_cause string, top_cause_minutes double")


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by=None) -> None:
    """Replace the table at ``path``; CSV is written with a header."""
    writer = df.write.mode("overwrite").format(fmt)
    if fmt == "csv":
        writer = writer.option("header", True)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    # Dynamic partition overwrite would keep stale partitions of an earlier
    # run; a published table is replaced whole.
    writer.option("partitionOverwriteMode", "static").save(path)


def publish_evidence(evidence: DataFrame, path: str, source: str, reference_year: int) -> None:
    """Write the evidence table and, beside it, its source, year and input row count.

    The row count is the sum of flights over the month grain, read from the
    written table, so the fact table is not scanned a second time.
    """
    write_table(evidence.select(*EVIDENCE_COLUMNS), f"{path}/table")
    spark = evidence.sparkSession
    written = spark.read.parquet(f"{path}/table")
    meta = written.where(F.col("grain") == "M").agg(
        F.lit(source).alias("source"), F.lit(reference_year).alias("reference_year"),
        F.coalesce(F.sum("flights"), F.lit(0)).cast("long").alias("input_rows"))
    write_table(meta.coalesce(1), f"{path}/meta", fmt="json")


def load_evidence(spark: SparkSession, path: str) -> tuple[DataFrame, bool]:
    """The published evidence and whether it exists.

    A missing table reads as an empty table with the declared schema, which
    every consumer treats as 'layer unavailable'.
    """
    if not exists(spark, f"{path}/table"):
        return spark.createDataFrame([], EVIDENCE_SCHEMA), False
    return spark.read.schema(EVIDENCE_SCHEMA).parquet(f"{path}/table"), True


def append_predictions(rows: DataFrame, path: str) -> None:
    """Append the assessed rows that the prediction log does not have yet, under its declared schema.

    An assessment is known by its ``id`` alone, so a run that is repeated, or was
    cut off while its files were put in place, adds each one once. Earlier files are
    not rewritten; of them, only the ids are read.
    """
    fields = [field.split(" ") for field in LOG_SCHEMA.split(", ")]
    new = rows.select(*(F.col(name).cast(kind).alias(name) for name, kind in fields))
    if exists(rows.sparkSession, path):
        new = new.join(rows.sparkSession.read.schema(LOG_SCHEMA).parquet(path).select("id"), "id", "left_anti")
    new.write.mode("append").parquet(path)
