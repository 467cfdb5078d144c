"""Stage outputs: replace a table, write dated Parquet, JSON lines or text.

Output folders default to the session's warehouse directory
(``spark.sql.warehouse.dir``), which on a cluster is shared storage. Intermediate
results of one run go to a folder of their own under ``spark.checkpoint.dir``, so
runs that overlap never touch each other's files.
"""

from __future__ import annotations

import datetime
import json
import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException


def warehouse_dir(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def run_folder(spark: SparkSession, root: str | None = None) -> str:
    """A new folder for one run's intermediate results.

    It lies under ``root`` if given, else under the folder that the session names in
    ``spark.checkpoint.dir``, which all executors share, else under the warehouse.
    """
    shared = root or spark.conf.get("spark.checkpoint.dir", None) or warehouse_dir(spark)
    return f"{shared.rstrip('/')}/run-{uuid.uuid4().hex}"


def store_stage(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at the new folder ``path`` and return it read back.

    The stored files cut the lineage: later steps and retries start from them. The
    schema is passed on, so an empty result can be read too.
    """
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table_path(spark: SparkSession, name: str, root: str | None = None) -> str:
    return f"{(root or warehouse_dir(spark)).rstrip('/')}/{name}"


COMMIT_SCHEMA = "version string, day date, schema string"


def replace_table(df: DataFrame, name: str, root: str | None = None, partition_by=None, day=None) -> DataFrame:
    """Publish ``df`` as the current version of table ``name`` and return that version read back.

    Each version has its own folder, and a line in the table's commit log makes it current. The
    line follows the data, so ``read_table`` never meets a half-written version, and a version
    that another run is still reading stays as it is. ``day`` is the day the version is for.
    Reading the written table back cuts the lineage: later steps and retries start
    from stored files, not from a recomputation of the whole plan.
    """
    spark, path = df.sparkSession, table_path(df.sparkSession, name, root)
    now = datetime.datetime.now(datetime.UTC).strftime("%Y%m%dT%H%M%S%f")
    version = f"_version-{now}-{uuid.uuid4().hex[:8]}"  # readers of the parent folder skip names like this
    writer = df.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{path}/{version}")
    values = zip((version, day, df.schema.json()), StructType.fromDDL(COMMIT_SCHEMA), strict=True)
    commit = spark.range(0, 1, 1, 1).select(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in values])
    commit.write.mode("append").json(f"{path}/_commits")
    return spark.read.schema(df.schema).parquet(f"{path}/{version}")


def table_versions(spark: SparkSession, name: str, root: str | None = None) -> list[Row]:
    """The complete versions of a published table, the current one first: path, day and schema.

    Runs keep what earlier runs wrote. All but the first versions may be removed once no
    run reads them.
    """
    path = table_path(spark, name, root)
    try:
        commits = spark.read.schema(COMMIT_SCHEMA).json(f"{path}/_commits").orderBy(F.desc("version")).collect()
    except AnalysisException as exc:
        raise MissingStageError(f"no version of table {path} is published") from exc
    return [Row(path=f"{path}/{c.version}", day=c.day, schema=c.schema) for c in commits]


def read_table(spark: SparkSession, name: str, root: str | None = None, before=None) -> DataFrame:
    """The current version of a published table, or the last one for a day before ``before``."""
    for version in table_versions(spark, name, root):
        if before is None or (version.day is not None and version.day < before):
            return spark.read.schema(StructType.fromJson(json.loads(version.schema))).parquet(version.path)
    raise MissingStageError(f"no version of table {name} is for a day before {before}")


def read_days(spark: SparkSession, name: str, root: str | None = None) -> DataFrame:
    """A published table that has versions for single days: the last version of every day."""
    last: dict = {}
    for version in table_versions(spark, name, root):
        last.setdefault(version.day, version)
    schema = next(iter(last.values())).schema
    return spark.read.schema(StructType.fromJson(json.loads(schema))).parquet(*[v.path for v in last.values()])


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite", partition_by=None) -> bool:
    """Append or overwrite Parquet at ``path``; an empty input leaves the target alone.

    Returns whether anything was written.
    """
    if mode not in ("overwrite", "append"):
        raise ValueError(f"unsupported write mode {mode!r}")
    if df.isEmpty():
        return False
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return True


def write_json(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Append or overwrite JSON lines at ``path``; an empty input replaces the old lines too."""
    if mode not in ("overwrite", "append"):
        raise ValueError(f"unsupported write mode {mode!r}")
    df.write.mode(mode).json(path)


def write_text(df: DataFrame, path: str, sep: str = ",", single_file: bool = False) -> None:
    """Write rows as delimited text lines; one file only when asked for."""
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").option("sep", sep).option("nullValue", "NULL").csv(path)


class MissingStageError(FileNotFoundError):
    """Raised when a stage folder that a job depends on does not exist."""


def read_stage(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet stage; a missing folder is an error that names it."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            raise MissingStageError(f"stage folder {path} does not exist") from exc
        raise
