"""Flight totals that grow load by load, each load counted once.

A version of the store holds three tables: the additive totals of all loads so far,
the ledger of those loads, and the flight evidence made from the totals. It is
written aside and takes its place in one rename, so totals and ledger never part: a
run that dies in between leaves the version before it, and folds its load when it is
run again. Two runs that fold at once cannot both take the next version; the later one
folds its load into what the earlier one left.

Earlier versions stay until the folder's owner removes them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.config import REFERENCE_YEAR
from tarmac.operators import flights as FL
from tarmac.sources import published as P
from tarmac.sources import sinks

LEDGER_SCHEMA = "load_id string, flights bigint"


class FlightLoads:
    """The store of flight totals in ``folder``, which need not exist yet."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def _version(self) -> int:
        """The newest version's number, 0 if there is none."""
        return max((int(name[1:]) for name in P.names(self.spark, self.folder) if name.startswith("v")), default=0)

    def _path(self, version: int, table: str = "") -> str:
        return f"{self.folder}/v{version:08d}/{table}"

    def exists(self) -> bool:
        return self._version() > 0

    def ledger(self) -> DataFrame:
        """``load_id`` and usable flights of every load folded so far."""
        version = self._version()
        if not version:
            return self.spark.createDataFrame([], LEDGER_SCHEMA)
        return self.spark.read.schema(LEDGER_SCHEMA).parquet(self._path(version, "loads"))

    def totals(self) -> DataFrame:
        """The additive totals of all loads, per grain and key."""
        return self.spark.read.parquet(self._path(self._version(), "totals"))

    def evidence(self) -> DataFrame:
        """The flight evidence of all loads, equal to that of all their records together."""
        return sinks.load_evidence(self.spark, self._path(self._version(), "evidence"))[0]

    def fold(self, load_id: str, flights: DataFrame) -> bool:
        """Add the records of one load; false, and no change, if a load of that id was folded before."""
        load = None
        while True:
            version, ledger = self._version(), self.ledger()
            if not ledger.where(F.col("load_id") == load_id).isEmpty():
                return False
            if load is None:
                aside = f"{self.folder}/writing-{uuid.uuid4().hex}"
                sinks.write_table(FL.flight_totals(FL.flight_measures(flights)), f"{aside}/load")
                load = self.spark.read.parquet(f"{aside}/load")
                entry = load.where(F.col("grain") == "M").agg(
                    F.lit(load_id).alias("load_id"), F.coalesce(F.sum("flights"), F.lit(0)).alias("flights"))
            attempt = f"{aside}/{version}"
            sinks.write_table(FL.merge_flight_totals(self.totals(), load) if version else load, f"{attempt}/totals")
            sinks.write_table(ledger.unionByName(entry).coalesce(1), f"{attempt}/loads")
            totals = self.spark.read.parquet(f"{attempt}/totals")
            sinks.publish_evidence(FL.flight_evidence(totals), f"{attempt}/evidence", source="flights", reference_year=REFERENCE_YEAR)
            if P.move_new(self.spark, attempt, self._path(version + 1)):
                return True
