"""Conversion of cell text to declared column types.

Declared types come from the table schema configuration.  Names compare
case-insensitively; anything unknown (or NULL) is a string column.  Every
conversion yields NULL for text it cannot convert, so a bad cell never fails
a job: the raw JSON stays on the row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cellgate.functions.text import (
    JAVA_DOUBLE,
    WHOLE_NUMBER,
    epoch_millis_to_ntz,
    java_trim,
    parse_timestamp_text,
)

# Declared type name -> Spark SQL type name of the target column.
DECLARED_TYPES = {
    "BIGINT": "bigint",
    "INT": "int",
    "DOUBLE": "double",
    "DECIMAL": "decimal(10,2)",
    "TIMESTAMP": "timestamp_ntz",
    "DATETIME": "timestamp_ntz",
    "BYTES": "binary",
    "STRING": "string",
}


def spark_type_name(declared: str | None) -> str:
    """Spark type name for a declared type; unknown or missing is string."""
    if declared is None:
        return "string"
    return DECLARED_TYPES.get(declared.upper(), "string")


def spark_type_column(declared: Column) -> Column:
    """The same mapping as a Column over a declared-type column."""
    upper = F.upper(declared)
    expr = F.lit("string")
    for name, target in reversed(list(DECLARED_TYPES.items())):
        expr = F.when(upper == F.lit(name), F.lit(target)).otherwise(expr)
    return expr


def convert_text(v: Column, type_name: str) -> Column:
    """Convert cell text to ``type_name`` (a value of DECLARED_TYPES)."""
    if type_name == "string":
        return v
    t = java_trim(v)
    if type_name in ("bigint", "int"):
        return F.when(t.rlike(WHOLE_NUMBER), t.try_cast(type_name))
    if type_name == "double":
        return F.when(t.rlike(JAVA_DOUBLE), t.try_cast("double"))
    if type_name == "decimal(10,2)":
        return F.when(t.rlike(JAVA_DOUBLE), t.try_cast("decimal(10,2)"))
    if type_name == "timestamp_ntz":
        return F.coalesce(parse_timestamp_text(t), epoch_millis_to_ntz(t))
    if type_name == "binary":
        return F.try_to_binary(t, F.lit("base64"))
    raise ValueError(f"no conversion to {type_name}")
