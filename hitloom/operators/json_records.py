"""Serialization for the JSON Lines exchange format: one object per line, holding the nine record fields."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    get,
    lit,
    md5,
    regexp_replace,
    replace,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType, StructField

from hitloom import schemas
from hitloom.functions.times import parse_iso_time
from hitloom.operators.parsing import with_column_evaluated_once
from hitloom.operators.windows import with_day_bucket

_WRITE_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "ignoreNullFields": "false",
}
_READ_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Any JSON value can be read as a string, so one invalid field doesn't invalidate the whole record.
_STRING_RECORD_SCHEMA = schemas.struct(
    **dict.fromkeys(schemas.RECORD.names, schemas.STRING)
)

# Anchored at the end of the previous match. Group 1 is everything before the next number literal; group 2 is the number.
_NEXT_NUMBER_PATTERN = (
    r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)(?=\s*+[,\]}])"
)


def to_json_bodies(records: DataFrame) -> DataFrame:
    """Replace the record fields with a JSON ``body`` column, dropping records with a null timestamp."""
    body = to_json(struct(*schemas.RECORD.names), _WRITE_OPTIONS)
    return (
        records.filter(col("timestamp").isNotNull())
        .withColumn("body", body)
        .drop(*schemas.RECORD.names)
    )


def from_json_bodies(bodies: DataFrame) -> DataFrame:
    """Replace ``body`` with the parsed record fields and ``day_bucket``.

    A row is kept only if its body is a single complete JSON object with a valid timestamp. A status or size
    that isn't an in-range JSON integer becomes null. Malformed input never fails the job.
    """
    # ``from_json`` rounds decimals to doubles and ignores anything after the first value. Numbers are therefore
    # quoted and wrapped in a sentinel, and the body is parsed in an array whose second element must come
    # back holding that sentinel. The sentinel is a hash of the body, so the body can't contain it.
    sentinel = col("_mark")
    df = with_column_evaluated_once(
        bodies, "_mark", concat(lit("<"), md5("body"), lit(">"))
    )
    quoted = regexp_replace(
        "body",
        lit(_NEXT_NUMBER_PATTERN),
        concat(lit('$1"'), sentinel, lit("$2"), sentinel, lit('"')),
    )
    json_array = concat(lit("["), quoted, lit(',{"ip":"'), sentinel, lit('"}]'))
    df = with_column_evaluated_once(
        df,
        "_values",
        from_json(json_array, ArrayType(_STRING_RECORD_SCHEMA), _READ_OPTIONS),
    )
    raw_fields = get("_values", 0)
    df = with_column_evaluated_once(
        df.filter(get("_values", 1)["ip"] == sentinel),
        "_time",
        parse_iso_time(raw_fields["timestamp"]),
    )

    def cast_field(field: StructField) -> Column:
        if field.name == "timestamp":
            return col("_time")
        value = raw_fields[field.name]
        number_text = when(value.startswith(sentinel), replace(value, sentinel))
        if field.dataType != schemas.STRING:
            return number_text.try_cast(field.dataType)
        unquoted = replace(
            replace(value, concat(lit('"'), sentinel)), concat(sentinel, lit('"'))
        )
        return number_text.when(value.contains(sentinel), unquoted).otherwise(value)

    passthrough_cols = [name for name in bodies.columns if name != "body"]
    return with_day_bucket(
        df.select(
            *passthrough_cols,
            *(cast_field(field).alias(field.name) for field in schemas.RECORD)
        )
    )
