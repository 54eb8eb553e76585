"""Change feeds from tables: encoding, fault injection and synthetic rows.

All randomness is a pure function of a seed and row values (hash-based
uniform draws), never ``rand()``, so a rerun, a retried task or a recomputed
partition gives exactly the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Wire tags of cells by column type, as change-data-capture feeds label them.
WIRE_TAGS = {
    "bigint": "null:INT64",
    "int": "null:INT32",
    "double": "null:FLOAT64",
    "decimal": "org.apache.kafka.connect.data.Decimal:BYTES",
    "timestamp": "io.debezium.time.Timestamp:INT64",
    "binary": "null:BYTES",
    "string": "null:STRING",
}


def uniform(seed: int | Column, *parts: Column | str) -> Column:
    """A uniform draw in [0, 1) from the first 32 bits of an MD5 digest."""
    text = F.concat_ws("|", F.lit(str(seed)) if isinstance(seed, int) else seed.cast("string"),
                       *[F.coalesce(F.col(p) if isinstance(p, str) else p.cast("string"), F.lit("␀")) for p in parts])
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)


def _plain_double(x: Column) -> Column:
    """A double with all its digits and no exponent; NaN and Infinity as named."""
    text = x.cast("string")
    part = [F.regexp_extract(text, r"^(-?)([0-9])\.([0-9]+)E(-?[0-9]+)$", i) for i in range(5)]
    fraction = F.regexp_replace(part[3], "0+$", "")
    exponent = part[4].try_cast("int")
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exponent - 1), part[2], fraction)
    digits = F.concat(part[2], F.rpad(fraction, F.greatest(exponent, F.length(fraction)), F.lit("0")))
    rest = F.substr(digits, exponent + 2)
    large = F.concat(F.substr(digits, F.lit(1), exponent + 1), F.when(rest != "", F.concat(F.lit("."), rest)).otherwise(""))
    return F.when(part[0] == "", text).otherwise(F.concat(part[1], F.when(exponent < 0, small).otherwise(large)))


def cell_text(c: Column, dtype: T.DataType) -> Column:
    """Column value as the text a change feed carries for it."""
    if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType, T.ByteType, T.DecimalType, T.StringType)):
        return c.cast("string")
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return _plain_double(c.cast("double"))
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    if isinstance(dtype, T.DateType):
        return F.date_format(c, "yyyy-MM-dd")
    if isinstance(dtype, T.BinaryType):
        return F.translate(F.base64(c), "\r\n", "")  # Spark breaks lines after 76 characters
    if isinstance(dtype, T.BooleanType):
        return c.cast("string")
    return c.cast("string")


def wire_tag(dtype: T.DataType) -> str:
    if isinstance(dtype, T.LongType):
        return WIRE_TAGS["bigint"]
    if isinstance(dtype, (T.IntegerType, T.ShortType, T.ByteType)):
        return WIRE_TAGS["int"]
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return WIRE_TAGS["double"]
    if isinstance(dtype, T.DecimalType):
        return WIRE_TAGS["decimal"]
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType, T.DateType)):
        return WIRE_TAGS["timestamp"]
    if isinstance(dtype, T.BinaryType):
        return WIRE_TAGS["binary"]
    return WIRE_TAGS["string"]


def text_image(df: DataFrame, columns: list[str] | None = None) -> Column:
    """The row's non-NULL columns as a map from name to cell text."""
    names = columns or df.columns
    m = F.create_map(*[x for n in names for x in (F.lit(n), cell_text(F.col(n), df.schema[n].dataType))])
    return F.map_filter(m, lambda k, v: v.isNotNull())


def tagged_image(df: DataFrame, columns: list[str] | None = None, texts: dict[str, Column] | None = None) -> Column:
    """The row's non-NULL columns as cells ``{type, value}`` keyed by name."""
    names = columns or df.columns
    texts = texts or {}
    pairs = []
    for n in names:
        dtype = df.schema[n].dataType
        value = texts.get(n, cell_text(F.col(n), dtype))
        pairs += [F.lit(n), F.struct(F.lit(wire_tag(dtype)).alias("type"), value.alias("value"))]
    return F.map_filter(F.create_map(*pairs), lambda k, v: v["value"].isNotNull())


def encode_changes(df: DataFrame, *, topic: str, database: str, table: str, key_field: str, opcode: str = "I",
                   source_type: str = "mysql", export_time: str, dialect: str = "v2",
                   texts: dict[str, Column] | None = None, columns: list[str] | None = None,
                   keep: tuple[str, ...] = ()) -> DataFrame:
    """Turn table rows into change messages ``(topic, msg_key, msg_value)``.

    One message per row, ``{"data": [record]}`` with the row's non-NULL
    columns as the after image.  ``texts`` overrides the text of some cells
    (used to send corrupted values).  The key is
    ``<key value>:<opcode>:<export time as epoch millis>``.
    """
    names = columns or [c for c in df.columns]
    t = F.lit(export_time).cast("timestamp_ntz")
    millis = F.unix_millis(t.cast("timestamp")).cast("string")
    image_name = "afterData" if dialect == "v2" else "after_data"
    key_text = texts[key_field] if texts and key_field in texts else cell_text(F.col(key_field), df.schema[key_field].dataType)
    record = F.struct(
        F.lit(database).alias("databasename"),
        F.lit(table).alias("tablename"),
        F.lit(opcode).alias("opcode"),
        F.lit(source_type).alias("type"),
        F.date_format(t, "yyyy-MM-dd HH:mm:ss.S").alias("timestamp"),
        F.concat(F.lit("export,"), F.lit(table), F.lit(":"), key_text).alias("pos"),
        F.lit(key_field).alias("keyfields"),
        F.struct(tagged_image(df, names, texts).alias(image_name)).alias("allfields"),
    )
    return df.select(
        *keep,
        F.lit(topic).alias("topic"),
        F.concat(key_text, F.lit(f":{opcode}:"), millis).alias("msg_key"),
        F.to_json(F.struct(F.array(record).alias("data"))).alias("msg_value"),
    )


def image_cells(image: Column, schema: T.StructType) -> Column:
    """A text image as cells ``{type, value}``, tagged by the column types of ``schema``."""
    tags = F.create_map(*[F.lit(x) for f in schema for x in (f.name, wire_tag(f.dataType))])
    return F.transform_values(image, lambda k, v: F.struct(F.try_element_at(tags, k).alias("type"), v.alias("value")))


def encode_row_changes(changes: DataFrame, schema: T.StructType, *, topic: str, database: str, table: str, key_field: str,
                       at: str, source_type: str = "mysql") -> DataFrame:
    """Turn ``changes(<key_field>, opcode, before, after)`` into change messages with both images."""
    t = F.lit(at).cast("timestamp_ntz")
    record = F.struct(
        F.lit(database).alias("databasename"), F.lit(table).alias("tablename"), "opcode", F.lit(source_type).alias("type"),
        F.date_format(t, "yyyy-MM-dd HH:mm:ss.S").alias("timestamp"), F.concat(F.lit(f"merge,{table}:"), key_field).alias("pos"),
        F.lit(key_field).alias("keyfields"),
        F.struct(image_cells(F.col("after"), schema).alias("afterData"), image_cells(F.col("before"), schema).alias("beforeData")).alias("allfields"))
    millis = F.unix_millis(t.cast("timestamp")).cast("string")
    return changes.select(F.lit(topic).alias("out_topic"), F.concat_ws(":", key_field, "opcode", millis).alias("msg_key"),
                          F.to_json(F.struct(F.array(record).alias("data"))).alias("msg_value"))
