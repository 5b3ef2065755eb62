"""A history table that holds one edition of every source file.

A feed publishes corrected files under their old names.  Such an edition replaces
the rows of its file and no others, and an edition older than the one loaded changes
nothing, so editions may arrive in any order and more than once.

Rows are stored by file and load.  A small second table, ``<name>_editions``, says
which load of each file counts.  It is replaced only after all new rows are written:
until then, and if a load fails, every file keeps its old rows.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableload.operators.joins import broadcast_if_small
from tableload.sinks.targets import nan_to_null_all, replace_table

#: Partitions of the table: a digest of the file's name, and the load that wrote the rows.
FILE_KEY, LOAD = "_file", "_load"


@dataclass(frozen=True)
class EditionTable:
    """The catalog table ``name`` of rows with ``file_name`` and ``edition``."""

    name: str

    @property
    def ledger(self) -> str:
        return f"{self.name}_editions"

    def editions(self, spark: SparkSession) -> DataFrame:
        """``file_name, edition, _load`` of every file loaded, also of empty ones."""
        if spark.catalog.tableExists(self.ledger):
            return spark.table(self.ledger)
        return spark.createDataFrame([], f"file_name string, edition int, {LOAD} string")

    def apply(self, rows: DataFrame, announced: DataFrame) -> None:
        """Load the files of ``announced (file_name, edition)`` from ``rows``, which
        have both columns too.

        Of several editions of a file the highest is taken, and only if it is higher
        than the one in the table.  An announced file without rows becomes empty.
        """
        spark, load = rows.sparkSession, uuid.uuid4().hex
        before = self.editions(spark)
        loaded = before.select("file_name", F.col("edition").alias("loaded"))
        newer = (announced.where("file_name IS NOT NULL").groupBy("file_name")
                 .agg(F.max("edition").cast("int").alias("edition"))
                 .join(loaded, "file_name", "left").where("loaded IS NULL OR edition > loaded")
                 .select("file_name", "edition", F.lit(load).alias(LOAD)))
        taken = nan_to_null_all(rows.join(broadcast_if_small(newer), ["file_name", "edition"])
                                .withColumn(FILE_KEY, F.md5("file_name")))
        # Files differ in size: large ones are split over several tasks, small ones joined.
        (taken.hint("rebalance", FILE_KEY).write.mode("append").partitionBy(FILE_KEY, LOAD)
         .format("parquet").saveAsTable(self.name))
        kept = before.join(newer.select("file_name"), "file_name", "left_anti")
        replace_table(kept.unionByName(newer), self.ledger)
        self._drop_replaced(spark)

    def _drop_replaced(self, spark: SparkSession) -> None:
        """Delete the rows that no longer count, those of failed loads too."""
        part = F.split("partition", "[=/]")
        stored = spark.sql(f"SHOW PARTITIONS {self.name}").select(part[1].alias(FILE_KEY), part[3].alias(LOAD))
        current = self.editions(spark).select(F.md5("file_name").alias(FILE_KEY), LOAD)
        for r in stored.join(current, [FILE_KEY, LOAD], "left_anti").toLocalIterator():
            spark.sql(f"ALTER TABLE {self.name} DROP IF EXISTS PARTITION "
                      f"({FILE_KEY} = '{r[FILE_KEY]}', {LOAD} = '{r[LOAD]}')")

    def read(self, spark: SparkSession) -> DataFrame:
        """The rows that count, ``file_name`` and ``edition`` first."""
        rows = spark.table(self.name)
        current = broadcast_if_small(self.editions(spark).select("file_name", LOAD))
        others = [c for c in rows.columns if c not in ("file_name", "edition", FILE_KEY, LOAD)]
        return rows.join(current, ["file_name", LOAD]).select("file_name", "edition", *others)
