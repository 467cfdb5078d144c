"""Text imports: delimited call lines, variable-width contact lines, packed profiles.

Lines are split with trailing empty fields kept (limit -1), so a blank last field
is a value of its own and never shifts or blanks the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CALL_FIELDS = ["task_id", "channel", "other_mobile", "direction", "call_time"]


def _null_text(c):
    return F.when(c != "NULL", c)


def _is_integer(c):
    return c.rlike(r"^[+-]?[0-9]+\z") & c.try_cast("bigint").isNotNull()


def parse_delimited_calls(lines: DataFrame, sep: str = ",", distinct: bool = False) -> DataFrame:
    """Call lines ``task_id,channel,other_mobile,direction,call_time`` to typed rows.

    Lines with a wrong field count, a non-integer task id or a 'NULL' call time are
    dropped; 'NULL' fields become null. ``distinct`` keeps one row per distinct line.
    """
    src = lines.select("value").distinct() if distinct else lines.select("value")
    parts = src.select(F.split(F.col("value"), sep, -1).alias("f"))
    ok = parts.where(
        (F.size("f") == len(CALL_FIELDS)) & _is_integer(F.col("f")[0]) & (F.col("f")[4] != "NULL")
    )
    return ok.select(
        F.col("f")[0].try_cast("bigint").alias("task_id"),
        *[_null_text(F.col("f")[i]).alias(name) for i, name in enumerate(CALL_FIELDS) if i > 0],
    )


def parse_ragged_contacts(lines: DataFrame, sep: str = ",") -> DataFrame:
    """Contact lines ``user_id,channel[,phone[,extra...]]`` to (user_id, channel, phone, extra).

    A missing or empty phone is null; fields after the phone are gathered, in order,
    into ``extra`` (empty fields as null, an empty list when there are none).
    """
    parts = lines.select(F.split(F.col("value"), sep, -1).alias("f"))
    ok = parts.where((F.size("f") >= 2) & _is_integer(F.col("f")[0]))
    phone = F.get(F.col("f"), 2)
    extra = F.transform(
        F.slice(F.col("f"), 4, F.greatest(F.size("f") - 3, F.lit(0))), lambda x: F.when(x != "", x)
    )
    return ok.select(
        F.col("f")[0].try_cast("bigint").alias("user_id"),
        F.col("f")[1].alias("channel"),
        F.when(phone != "", phone).alias("phone"),
        F.when(F.size("f") > 3, extra).otherwise(F.array().cast("array<string>")).alias("extra"),
    )


def _phone_list(c):
    inner = F.regexp_replace(F.regexp_replace(c, r"^\[", ""), r"\]$", "")
    return F.when(
        c.isNull() | (c == "NULL") | (inner == ""), F.array().cast("array<string>")
    ).otherwise(F.split(inner, ",", -1))


def _present(c):
    """A field's text; a blank field is null."""
    return F.when(F.trim(c) != "", c)


def parse_packed_profiles(lines: DataFrame) -> DataFrame:
    """Packed profile lines to nested rows.

    ``mobile,user_id,channel==[(phone;dir;time),...]==[call aliases]==[contacts]==[contact aliases]``;
    each list is read from its own field, and 'NULL' or '[]' is an empty list.
    """
    parts = lines.select(F.split(F.col("value"), "==", -1).alias("s")).where(F.size("s") == 5)
    ids = F.split(F.col("s")[0], ",", -1)
    triples_text = F.regexp_replace(F.regexp_replace(F.col("s")[1], r"^\[\(?", ""), r"\)?\]$", "")
    triples = F.when(
        (F.col("s")[1] == "NULL") | (triples_text == ""), F.array().cast("array<string>")
    ).otherwise(F.split(triples_text, r"\),\(", -1))
    calls = F.transform(triples, lambda t: F.struct(
        _present(F.get(F.split(t, ";", -1), 0)).alias("other_mobile"),
        _present(F.get(F.split(t, ";", -1), 1)).alias("direction"),
        F.get(F.split(t, ";", -1), 2).try_cast("timestamp_ntz").alias("call_ts"),
    ))
    return parts.where(F.size(ids) == 3).select(
        ids[0].alias("mobile"),
        ids[1].try_cast("bigint").alias("user_id"),
        ids[2].alias("channel"),
        calls.alias("calls"),
        _phone_list(F.col("s")[2]).alias("call_aliases"),
        _phone_list(F.col("s")[3]).alias("contacts"),
        _phone_list(F.col("s")[4]).alias("contact_aliases"),
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path)


def read_delimited_calls(spark: SparkSession, path: str, sep: str = ",", distinct: bool = False) -> DataFrame:
    return parse_delimited_calls(read_lines(spark, path), sep, distinct)


def read_ragged_contacts(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    return parse_ragged_contacts(read_lines(spark, path), sep)


def read_packed_profiles(spark: SparkSession, path: str) -> DataFrame:
    return parse_packed_profiles(read_lines(spark, path))
