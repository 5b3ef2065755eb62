"""Running the logged monthly loads again, in the order in which they were asked for."""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableload.functions.trip_schema import yellow_declared
from tableload.functions.values import month_argument
from tableload.operators.typing import compiled_methods
from tableload.plans.csv_loads import LoadError, StagedCsv, stage_typed_csv, write_staged
from tableload.plans.requests import MONTHLY_LOAD, request_checks
from tableload.sinks.targets import remove_own_folder
from tableload.sources.files import month_glob

LOG = logging.getLogger(__name__)
#: Months read at a time, since a month may be one file that only one task can read.
MONTHS_AT_ONCE = 12


def replay_monthly_loads(spark: SparkSession, requests: DataFrame, source_root: str,
                         database: str) -> DataFrame:
    """Run every valid monthly load of the log by time, then id, each replacing
    its target table in ``database``.

    A run whose month has no file or a failing value leaves its table as it was.
    Returns ``target_table, request_id, year, month, n_rows`` of each table that
    some run filled: its last successful run and the rows it holds at the end.
    A month's files are read and checked once, however often it is asked for.
    """
    valid = request_checks(requests).where((F.col("job") == MONTHLY_LOAD) & F.col("valid"))
    runs = (valid.orderBy("requested_at", "request_id")
            .select("request_id", "target_table", F.col("year").cast("int").alias("year"),
                    month_argument(F.col("month")).alias("month")))
    months: dict[tuple[int, int], StagedCsv | None] = {}
    last = {}

    def stage(month: tuple[int, int]) -> None:
        try:
            months[month] = stage_typed_csv(spark, source_root, month_glob([month]), yellow_declared())
        except (FileNotFoundError, LookupError, ValueError) as why:
            LOG.warning("month %s-%02d cannot be loaded: %s", *month, why)
            months[month] = None

    try:
        wanted = [tuple(r) for r in runs.select("year", "month").distinct().collect()]
        with compiled_methods(spark), ThreadPoolExecutor(MONTHS_AT_ONCE) as pool:
            list(pool.map(stage, wanted))
        for run in runs.toLocalIterator():
            month = (run["year"], run["month"])
            if months[month] is None:
                continue
            try:
                write_staged(spark, months[month], f"{database}.{run['target_table']}")
            except LoadError as why:
                LOG.warning("request %s failed: %s", run["request_id"], why)
                continue
            last[run["target_table"]] = (run["request_id"], *month)
    finally:
        for staged in months.values():
            if staged is not None:
                remove_own_folder(spark, staged.path)
    rows = [(table, *run, spark.table(f"{database}.{table}").count()) for table, run in last.items()]
    return spark.createDataFrame(
        rows, "target_table string, request_id bigint, year int, month int, n_rows bigint")
