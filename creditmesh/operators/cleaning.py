"""Cleaning: normalized call logs, phone rules, address books and contact slots."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditmesh.functions import (
    INCOMING,
    OUTGOING,
    carrier_valid,
    digits_valid,
    epoch_millis,
    format_seconds,
    loose_valid,
    normalize_phone,
    parse_call_time,
)

SLOT_COLUMNS = ["phone1", "phone2", "phone3", "phone4", "phone5"]


def direction_kind(c="direction"):
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c == OUTGOING, F.lit("out")).when(c == INCOMING, F.lit("in"))


def cleaned_call_columns() -> list:
    """The cleaned call-log columns as expressions over the raw columns."""
    dur = F.col("duration")
    return [
        F.col("task_id"),
        F.col("channel"),
        F.col("mobile"),
        F.col("other_mobile"),
        normalize_phone("other_mobile").alias("other_mobile_norm"),
        direction_kind().alias("direction_kind"),
        parse_call_time("call_time").alias("call_ts"),
        F.when(dur.rlike(r"^[0-9]+\z"), dur.try_cast("int")).alias("duration_s"),
        F.col("dt"),
    ]


def clean_calls(calls: DataFrame) -> DataFrame:
    """One cleaned row per call-log row; repeated rows stay repeated.

    Adds the normalized partner phone, the parsed call time, the call length in
    seconds (digits only) and the direction as 'out' / 'in' / null.
    """
    return calls.select(*cleaned_call_columns())


def phone_normalization(calls: DataFrame) -> DataFrame:
    """Each distinct raw partner phone with its normalized form."""
    raw = calls.select(F.col("other_mobile").alias("raw")).where(F.col("raw").isNotNull()).distinct()
    return raw.select("raw", normalize_phone("raw").alias("normalized"))


def mobile_validity(calls: DataFrame) -> DataFrame:
    """Each distinct normalized partner phone classified by the three validity rules."""
    phones = (
        calls.select(normalize_phone("other_mobile").alias("phone"))
        .where(F.col("phone").isNotNull())
        .distinct()
    )
    return phones.select(
        "phone",
        carrier_valid("phone").alias("carrier"),
        loose_valid("phone").alias("loose"),
        digits_valid("phone").alias("digits"),
    )


def call_time_normalization(calls: DataFrame) -> DataFrame:
    """Each distinct raw call time, parsed, as epoch milliseconds and as canonical text."""
    raw = calls.select(F.col("call_time").alias("raw")).where(F.col("raw").isNotNull()).distinct()
    parsed = raw.select("raw", parse_call_time("raw").alias("call_ts"))
    return parsed.select(
        "raw",
        "call_ts",
        epoch_millis("call_ts").alias("epoch_ms"),
        format_seconds("call_ts").alias("text"),
    )


def vcard_phones(address_books: DataFrame) -> DataFrame:
    """(user_id, channel, phone) for every comma-separated piece of every book entry."""
    entries = address_books.select("user_id", "channel", F.explode("entries").alias("e"))
    pieces = entries.select("user_id", "channel", F.explode(F.split(F.col("e.phone"), ",", -1)).alias("piece"))
    return pieces.select("user_id", "channel", normalize_phone("piece").alias("phone"))


def slot_phones(contact_slots: DataFrame) -> DataFrame:
    """(user_id, channel, phone) for every non-null slot phone, by one unpivot scan."""
    long = contact_slots.unpivot(["user_id", "channel"], SLOT_COLUMNS, "slot", "piece")
    return long.where(F.col("piece").isNotNull()).select(
        "user_id", "channel", normalize_phone("piece").alias("phone")
    )


def book_phones(address_books: DataFrame, contact_slots: DataFrame) -> DataFrame:
    """The distinct phone set of each account from its uploaded books and contact slots."""
    both = vcard_phones(address_books).unionByName(slot_phones(contact_slots))
    return both.where(F.col("phone").isNotNull() & (F.col("phone") != "")).distinct()


def union_sources(frames: dict[str, DataFrame], column: str = "source") -> DataFrame:
    """Stack one table that comes from several databases, tagging each with its source.

    A frame that already carries the column keeps its values.
    """
    tagged = [
        df if column in df.columns else df.withColumn(column, F.lit(name)) for name, df in frames.items()
    ]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged)


def present(c) -> F.Column:
    """A value that is not null, not blank after trimming and not the text 'NULL'."""
    c = F.col(c) if isinstance(c, str) else c
    return c.isNotNull() & (F.trim(c) != "") & (c != "NULL")


def consolidate(df: DataFrame, keys: list[str], order: str, columns: list[str]) -> DataFrame:
    """Collapse partial rows: each column takes its latest present value by ``order``.

    Ties on ``order`` between different present values go to the larger value. The
    order column itself becomes the latest order of the key. One aggregation, so
    Spark combines partial results before the shuffle.
    """
    aggs = [
        F.max(F.when(present(c), F.struct(F.col(order).alias("o"), F.col(c).alias("v")))).getField("v").alias(c)
        for c in columns
    ]
    return df.groupBy(*keys).agg(*aggs, F.max(order).alias(order))


def consolidate_contact_slots(contact_slots: DataFrame) -> DataFrame:
    out = consolidate(contact_slots, ["user_id", "channel"], "updated_ts", SLOT_COLUMNS)
    return out.select("user_id", "channel", *SLOT_COLUMNS, "updated_ts")


__all__ = [
    "SLOT_COLUMNS",
    "book_phones",
    "call_time_normalization",
    "clean_calls",
    "cleaned_call_columns",
    "consolidate",
    "consolidate_contact_slots",
    "direction_kind",
    "mobile_validity",
    "phone_normalization",
    "present",
    "slot_phones",
    "union_sources",
    "vcard_phones",
]
