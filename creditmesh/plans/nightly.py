"""Nightly refresh: rebuild the base tables, publish them by name, and report what changed."""

from __future__ import annotations

import datetime
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditmesh.functions.codes import DEFAULT_AS_OF
from creditmesh.operators import cleaning, entities, training
from creditmesh.plans.context import Inputs
from creditmesh.sources.stages import read_table, replace_table, table_versions
from creditmesh.sources.warehouse import as_date, read_history

BASE_TABLES: dict[str, Callable[[Inputs], DataFrame]] = {
    "call_log_history": lambda inp: cleaning.clean_calls(read_history(inp.tables.call_logs, inp.as_of)),
    "application_events": lambda inp: inp.events,
    "loan_events": lambda inp: inp.loans,
    "repayment_events": lambda inp: inp.repayments,
    "latest_applicants": lambda inp: entities.latest_applicants(inp.tables.applications, inp.tables.borrowers, inp.as_of),
}


def publish_base_tables(spark: SparkSession, root: str, as_of, out: str | None = None) -> None:
    """Rebuild every base table as of a day and make it the current version under its name."""
    inp = Inputs(spark, root, as_of)
    for name, build in BASE_TABLES.items():
        replace_table(build(inp), name, out, day=inp.as_of)


def table_changes(spark: SparkSession, out: str | None = None) -> DataFrame:
    """For each base table, the rows that its current version gained and lost since the night before."""
    reports = []
    for name in BASE_TABLES:
        day = next(v.day for v in table_versions(spark, name, out))
        changes = training.row_changes(read_table(spark, name, out), read_table(spark, name, out, before=day))
        reports.append(changes.select(F.lit(name).alias("table_name"), F.lit(day).alias("version_day"), "*"))
    return reduce(DataFrame.unionByName, reports)


def nightly_table_refresh(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, out: str | None = None) -> DataFrame:
    """Publish the base tables of two nights in turn and report the second night's changes.

    The jobs that follow find each table with ``read_table``. Versions of older nights stay
    until they are removed; ``table_versions`` lists them.
    """
    day = as_date(as_of)
    for night in (day - datetime.timedelta(days=1), day):
        publish_base_tables(spark, root, night, out)
    return table_changes(spark, out)
