"""Decoding of change envelopes.

A change message value is JSON of the form ``{"data": [record, ...]}``.  Each
record carries string metadata (database, table, opcode, source type, commit
time, log position, key field names) and ``allfields`` with an after and a
before image.  Images map column names to cells ``{"type": tag, "value": any}``.
Two dialects name the images differently: ``afterData``/``beforeData`` (v2)
and ``after_data``/``before_data`` (v1).

Decoding is one ``from_json`` with a fixed schema.  Messages that the fixed
schema rejects only because a record after the first is not an object take
a second, looser parse; Spark evaluates it for those rows alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

META_FIELDS = ("databasename", "tablename", "opcode", "type", "timestamp", "pos", "keyfields")

CELL = T.StructType([T.StructField("type", T.StringType()), T.StructField("value", T.StringType())])
IMAGE = T.MapType(T.StringType(), CELL)
ALLFIELDS = T.StructType(
    [T.StructField(n, IMAGE) for n in ("afterData", "beforeData", "after_data", "before_data")]
)
RECORD = T.StructType(
    [T.StructField(n, T.StringType()) for n in META_FIELDS] + [T.StructField("allfields", ALLFIELDS)]
)
_CORRUPT = "_corrupt"


def _wrapped(record: T.DataType) -> T.StructType:
    """Schema of a message inside ``{"message": [...], "end": 1}``."""
    message = T.ArrayType(T.StructType([T.StructField("data", T.ArrayType(record))]))
    return T.StructType([
        T.StructField("message", message), T.StructField("end", T.IntegerType()), T.StructField(_CORRUPT, T.StringType()),
    ])


ENVELOPE = _wrapped(RECORD)
LOOSE_ENVELOPE = _wrapped(T.StringType())

# A cell value that is a number with a fraction or exponent.
_CELL_NUMBER = (
    r'("value"[ \t\r\n]*:[ \t\r\n]*)'
    r"(-?(?:0|[1-9][0-9]*)(?=[.eE])(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)(?=[ \t\r\n]*[,}])"
)
_JSON_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _CORRUPT, "allowSingleQuotes": "false"}

# Columns of the decoded first record, in contract order.
RECORD_COLUMNS = (
    "database_name",
    "table_name",
    "opcode",
    "source_type",
    "record_timestamp",
    "pos",
    "keyfields",
    "dialect",
    "after",
    "before",
)

MESSAGE_KEY = ("topic", "kafka_partition", "kafka_offset")


def _wrap(value: Column) -> Column:
    """The text that is parsed for a message.

    The JSON parser stops at the end of the first value, so the message is put
    alone inside an array of an object, where text after it is an error.  It also respells
    fractions and exponents (1e12 as 1.0E12), so such cell values are quoted.
    """
    return F.concat(F.lit('{"message":['), F.regexp_replace(value, _CELL_NUMBER, '$1"$2"'), F.lit('],"end":1}'))


def _whole(parsed: Column) -> Column:
    return F.coalesce(parsed[_CORRUPT].isNull() & (parsed["end"] == 1) & (F.size(parsed["message"]) == 1), F.lit(False))


def _tag_records(data: Column) -> Column:
    """Records of a strictly parsed envelope, each flagged as an object."""
    return F.transform(data, lambda r: F.struct(r.alias("rec"), r.isNotNull().alias("is_object")))


def _loose_records(data: Column) -> Column:
    """Records of an envelope whose elements were kept as JSON text."""
    return F.transform(
        data,
        lambda s: F.struct(
            F.when(s.startswith("{"), F.from_json(s, RECORD, _JSON_OPTIONS)).alias("rec"),
            F.coalesce(s.startswith("{"), F.lit(False)).alias("is_object"),
        ),
    )


def decode_messages(messages: DataFrame, value_col: str = "msg_value") -> DataFrame:
    """Parse every message; one output row per input row.

    Adds ``decoded`` (the value is a JSON object or ``null``, ``data`` is an
    array or absent, and ``data[0]``, when present, is an object),
    ``record_count`` and ``records`` (array of ``struct<rec, is_object>``).
    Undecodable messages get ``decoded = false`` and NULL count and records.
    """
    value = F.col(value_col)
    # The strict parse runs once per row in its own projection; the CASE below
    # only refers to its result.  The loose parse is only reached on rows the
    # strict schema rejected.
    with_parse = messages.select(
        "*",
        F.from_json(_wrap(value), ENVELOPE, _JSON_OPTIONS).alias("_strict"),
    )
    strict = F.col("_strict")
    loose = F.from_json(_wrap(value), LOOSE_ENVELOPE, _JSON_OPTIONS)
    # Anchored tests on the first characters; no copy of the message is made.
    is_object_text = F.coalesce(value.rlike(r"^[ \t\r\n]*\{"), F.lit(False))
    is_json_null = F.coalesce(value.rlike(r"^[ \t\r\n]*null[ \t\r\n]*$"), F.lit(False))
    is_json_blank = value.rlike(r"^[ \t\r\n]*$")
    empty = F.array().cast(T.ArrayType(T.StructType([T.StructField("rec", RECORD), T.StructField("is_object", T.BooleanType())])))

    def loose_result(parsed: Column) -> Column:  # a lambda's argument is evaluated once
        return F.when(_whole(parsed), F.coalesce(_loose_records(parsed["message"][0]["data"]), empty))

    # records: NULL means "not decodable"; each branch is evaluated lazily.
    records = (
        F.when(value.isNull() | is_json_blank, F.lit(None))
        .when(is_json_null, empty)
        .when(~is_object_text, F.lit(None))
        .when(_whole(strict), F.coalesce(_tag_records(strict["message"][0]["data"]), empty))
        .otherwise(F.get(F.transform(F.array(loose), loose_result), 0))
    )
    # A Generate node keeps later filters from re-running the parse.
    parsed = with_parse.withColumn(
        "_parse", F.explode(F.array(F.struct(records.alias("records"))))
    ).drop("_strict")
    recs = F.col("_parse.records")
    first_ok = (F.size(recs) == 0) | F.coalesce(F.get(recs, 0)["is_object"], F.lit(False))
    decoded = recs.isNotNull() & first_ok
    return parsed.select(
        *[c for c in messages.columns],
        decoded.alias("decoded"),
        F.when(decoded, F.size(recs)).alias("record_count"),
        F.when(decoded, recs).alias("records"),
    )


def image_values(image: Column) -> Column:
    """Cell values as text; of a repeated name the last counts, and NULL cells and NULL values are left out."""
    last = F.map_from_entries(F.map_entries(image))
    kept = F.map_filter(last, lambda k, v: v.isNotNull() & v["value"].isNotNull())
    return F.transform_values(kept, lambda k, v: v["value"])


def record_columns(rec: Column, dialects: tuple[str, ...] = ("v2", "v1")) -> list[Column]:
    """Metadata and images of one record struct, named as RECORD_COLUMNS."""
    af = rec["allfields"]
    if dialects == ("v2", "v1"):
        after_img = F.coalesce(af["afterData"], af["after_data"])
        before_img = F.coalesce(af["beforeData"], af["before_data"])
        dialect = F.when(af["afterData"].isNotNull(), "v2").when(af["after_data"].isNotNull(), "v1")
    elif dialects == ("v1",):
        after_img, before_img = af["after_data"], af["before_data"]
        dialect = F.when(af["after_data"].isNotNull(), "v1")
    elif dialects == ("v2",):
        after_img, before_img = af["afterData"], af["beforeData"]
        dialect = F.when(af["afterData"].isNotNull(), "v2")
    else:
        raise ValueError(f"unknown dialects {dialects}")
    return [
        rec["databasename"].alias("database_name"),
        rec["tablename"].alias("table_name"),
        rec["opcode"].alias("opcode"),
        rec["type"].alias("source_type"),
        rec["timestamp"].alias("record_timestamp"),
        rec["pos"].alias("pos"),
        rec["keyfields"].alias("keyfields"),
        dialect.alias("dialect"),
        image_values(after_img).alias("after"),
        image_values(before_img).alias("before"),
    ]


def first_records(decoded: DataFrame, dialects: tuple[str, ...] = ("v2", "v1")) -> DataFrame:
    """One row per message with the first record's columns (NULL when undecoded).

    Later records of an envelope are ignored, as the gate does.
    """
    rec = F.get(F.col("records"), 0)["rec"]
    keep = [c for c in decoded.columns if c != "records"]
    return decoded.select(*keep, *record_columns(rec, dialects))


def later_records(decoded: DataFrame, dialects: tuple[str, ...] = ("v2", "v1")) -> DataFrame:
    """One row per record after the first of a decodable envelope.

    ``record_index`` counts from 1, so these rows start at 2; ``is_object``
    tells whether the element was a JSON object.
    """
    keep = [c for c in decoded.columns if c != "records"]
    exploded = decoded.where(F.col("decoded")).select(
        *keep, F.posexplode(F.col("records")).alias("_pos", "_r")
    ).where(F.col("_pos") >= 1)
    return exploded.select(
        *keep,
        (F.col("_pos") + 1).cast("int").alias("record_index"),
        F.col("_r.is_object").alias("is_object"),
        *record_columns(F.col("_r.rec"), dialects),
    )


def _groupable(dtype: T.DataType) -> bool:
    if isinstance(dtype, T.MapType):
        return False
    if isinstance(dtype, T.StructType):
        return all(_groupable(f.dataType) for f in dtype.fields)
    if isinstance(dtype, T.ArrayType):
        return _groupable(dtype.elementType)
    return True


def distinct_records(df: DataFrame, key: tuple[str, ...] = MESSAGE_KEY) -> DataFrame:
    """Keep one row per landed record; redelivered copies are identical.

    Placed after the narrow decode and checks, so the shuffle carries only the
    columns a caller still needs.  Because copies are identical, a plain
    ``distinct`` over the projected columns removes them with a hash
    aggregate and map-side combining; only rows holding map columns (which
    cannot be grouped) fall back to ``dropDuplicates`` on the key.
    """
    if all(_groupable(f.dataType) for f in df.schema.fields):
        return df.distinct()
    return df.dropDuplicates(list(key))
