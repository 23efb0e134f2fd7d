"""Raw CSV deliveries: typed on the way in, with broken records set aside.

A delivery is a CSV file, or a folder of them, for one table: UTF-8 with a header,
doubled quotes inside quoted text, nothing between commas for null and ``""`` for an
empty text. Columns are found by their header name, in any order.

A record is broken if it has too many or too few fields or a value that is not of its
column's type. It never loads; its text is kept in a table of its own.
"""

from __future__ import annotations

import uuid
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType, StringType, StructField, StructType

from tarmac.sources.published import exists, move_new
from tarmac.sources.tables import RAW_SCHEMAS, table_path

_RECORD = "_record"
# Stands for nothing between two commas, which thereby differs from an empty text.
_NOTHING = "\x01"
CSV_FORMAT = {"header": True, "encoding": "UTF-8", "quote": '"', "escape": '"', "dateFormat": "yyyy-MM-dd"}


def _in_header_order(spark: SparkSession, path: str, schema: StructType) -> StructType:
    """The declared types in the order of the delivery's header; unknown columns are text."""
    header = spark.read.options(**CSV_FORMAT).csv(path).columns
    missing = [c for c in schema.names if c not in header]
    if missing:
        raise ValueError(f"{path} lacks required columns: {', '.join(missing)}")
    return StructType([schema[c] if c in schema.names else StructField(c, StringType()) for c in header])


@contextmanager
def _both_files_open(spark: SparkSession):
    """Let a task write loaded and broken records side by side, instead of sorting all of them by outcome first."""
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "2")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def load_delivery(spark: SparkSession, path: str, name: str, folder: str, multi_line: bool = True) -> tuple[DataFrame, DataFrame]:
    """Load a delivery as table ``name`` of ``folder``, in one pass; returns the table and its broken records.

    The records lie beside it as ``<name>_broken``. A table that is there already is
    left alone, and loading fails. With ``multi_line`` texts may hold line breaks, and
    each file is read by one task; without it, large files are read in parallel.
    """
    schema = StructType.fromDDL(RAW_SCHEMAS[name])
    declared = StructType([*_in_header_order(spark, path, schema), StructField(_RECORD, StringType())])
    raw = spark.read.schema(declared).options(
        **CSV_FORMAT, multiLine=multi_line, enforceSchema=False, nullValue=_NOTHING, emptyValue="",
        mode="PERMISSIVE", columnNameOfCorruptRecord=_RECORD).csv(path)
    aside = f"{folder.rstrip('/')}/loading-{uuid.uuid4().hex}"
    outcome = F.when(F.col(_RECORD).isNull(), "loaded").otherwise("broken")
    with _both_files_open(spark):
        raw.select(*schema.names, _RECORD, outcome.alias("outcome")).write.partitionBy("outcome").parquet(aside)
    tables = []
    for part, table, columns in (("loaded", name, schema), ("broken", f"{name}_broken", StructType([StructField(_RECORD, StringType())]))):
        source, target = f"{aside}/outcome={part}", table_path(folder, table)
        if not exists(spark, source):
            spark.createDataFrame([], columns).write.parquet(source)
        if not move_new(spark, source, target):
            raise FileExistsError(f"{target} is there already")
        tables.append(spark.read.schema(columns).parquet(target))
    return tables[0], tables[1].withColumnRenamed(_RECORD, "record")


def column_report(name: str, loaded: DataFrame, broken: DataFrame) -> DataFrame:
    """One row per column of a loaded table: its type, how full it is, and a control total.

    The total adds up the sizes of all finite numbers, or the characters of all
    texts; it is null for dates and for columns without a value.
    """
    def total(field: StructField) -> F.Column:
        value = F.col(field.name)
        if isinstance(field.dataType, NumericType):
            size = F.abs(value.cast("double"))
            return F.sum(F.when(~F.isnan(size) & (size < float("inf")), size))
        return F.lit(None) if isinstance(field.dataType, DateType) else F.sum(F.char_length(value))

    fields = loaded.schema.fields
    sums = loaded.agg(F.count("*").alias("loaded"), *[F.count(f.name).alias(f"filled_{i}") for i, f in enumerate(fields)],
                      *[total(f).cast("double").alias(f"total_{i}") for i, f in enumerate(fields)])
    rows = F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"),
                              F.col(f"filled_{i}").alias("filled"), F.col(f"total_{i}").alias("total")) for i, f in enumerate(fields)])
    return sums.crossJoin(broken.agg(F.count("*").alias("broken"))).select(
        F.lit(name).alias("table_name"), "loaded", "broken", F.inline(rows)).select(
        "table_name", "column_name", "data_type", "loaded", "broken", "filled", "total")


def import_deliveries(spark: SparkSession, landing: str, folder: str) -> DataFrame:
    """Load ``<landing>/<table>.csv`` of the three raw tables into ``folder``, where the jobs read them.

    Returns the report on every column loaded.
    """
    reports = [column_report(name, *load_delivery(spark, f"{landing.rstrip('/')}/{name}.csv", name, folder)) for name in RAW_SCHEMAS]
    return reduce(DataFrame.unionByName, reports)
