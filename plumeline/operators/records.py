"""Parse JSON payloads into columns and serialize them back. Bad payloads yield nulls, not errors."""

import secrets
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import getitem

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    StringType,
    StructType,
    TimestampType,
)

from plumeline.functions.numbers import has_exponent, format_plain_decimal
from plumeline.functions.times import parse_timestamp

# Spark config key for the time zone of naive timestamps. If it is unset, they parse to null.
DEFAULT_TIME_ZONE_SETTING = "spark.plumeline.defaultZone"

# Payloads are parsed inside a wrapper. Its name is random, so no sender can forge the wrapper's end.
_WRAPPER_FIELD = f"frame{secrets.token_hex(8)}"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_faulty",
}

# Matches how `from_json` renders a number, boolean, array or object found in a string field.
_MAYBE_NON_STRING_PATTERN = r"^(?:[\[{]|(?:true|false|-?\d[\d.eE+-]*+)\z)"
_JSON_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+")'
_STRING_MARKER = "_"


def decode_text(payload: Column) -> Column:
    """Decode UTF-8 bytes, replacing invalid bytes with U+FFFD."""
    return F.make_valid_utf8(payload.cast("string"))


def flatten_json(
    messages: DataFrame,
    schema: StructType,
    paths: Mapping[str, str],
    passthrough_cols: Sequence[str] = (),
    valid_flag_col: str | None = None,
) -> DataFrame:
    """Select `passthrough_cols`, then one column per dotted path into the JSON object in `payload`.

    A field that is missing or does not match its type in `schema` is null, without affecting the
    other fields. If the payload isn't exactly one complete UTF-8 JSON object, all fields are null,
    as is `valid_flag_col`, which is otherwise true. Fields not in `paths` are skipped unparsed.
    """
    text = F.try_validate_utf8(F.col("payload").cast("string"))
    default_zone = messages.sparkSession.conf.get(DEFAULT_TIME_ZONE_SETTING, None)

    # Parse inside a generator expression so that predicate pushdown can't duplicate the parsing.
    parse_expr = _parse_wrapped_json(text, _wire_type(schema, paths.values()))
    parsed_df = messages.select(
        *dict.fromkeys([*passthrough_cols, "payload"]), F.inline(F.array(parse_expr))
    )
    objects = F.col(_WRAPPER_FIELD)
    is_single_object = (F.size(objects) == 2) & F.get(objects, 1)[_WRAPPER_FIELD]
    # `from_json` tolerates some syntax errors just as it does type mismatches. The few corrupt
    # records are reparsed with an empty schema, which fails only on a syntax error.
    is_well_formed = F.isnull("_faulty") | F.isnull(
        _parse_wrapped_json(text, StructType())["_faulty"]
    )
    body = F.when(is_single_object & is_well_formed, F.get(objects, 0)).alias("_body")

    def extract_field(path: str) -> Column:
        value, data_type = F.col("_body"), schema
        for name in path.split("."):
            value = value[name]
            data_type = data_type[name].dataType
        if isinstance(data_type, TimestampType):
            return parse_timestamp(value, default_zone)
        if isinstance(data_type, StringType):
            validated = F.when(_is_json_string(text, path), value)
            return F.when(value.rlike(_MAYBE_NON_STRING_PATTERN), validated).otherwise(
                value
            )
        return value

    fields = [extract_field(path).alias(name) for name, path in paths.items()]
    flag_cols = (
        [F.when(F.isnotnull("_body"), True).alias(valid_flag_col)]
        if valid_flag_col
        else []
    )
    return parsed_df.select("*", body).select(*passthrough_cols, *fields, *flag_cols)


def encode_json(schema: StructType) -> Column:
    """Serialize the columns of a flat schema as one compact UTF-8 JSON object, omitting nulls.

    Timestamps are in UTC, with millisecond precision unless they need microseconds. Numbers are
    written without scientific notation.
    """

    def columns_of_type(data_type: type[DataType]) -> list[str]:
        return [field.name for field in schema if isinstance(field.dataType, data_type)]

    def serialize(fraction_pattern: str) -> Column:
        options = {
            "ignoreNullFields": "true",
            "timeZone": "UTC",
            "timestampFormat": f"yyyy-MM-dd'T'HH:mm:ss.{fraction_pattern}'Z'",
        }
        return F.to_json(F.struct(*schema.names), options)

    text = serialize("SSS")
    for name in columns_of_type(TimestampType):
        text = F.when(F.unix_micros(name) % 1000 != 0, serialize("SSSSSS")).otherwise(
            text
        )
    for name in columns_of_type(DoubleType):
        key, number = F.lit(f'"{name}":'), F.col(name)
        original = F.concat(key, number.cast("string"))
        replacement = F.concat(key, format_plain_decimal(number))
        text = F.when(
            has_exponent(number), F.replace(text, original, replacement)
        ).otherwise(text)
    return text.cast("binary")


def _parse_wrapped_json(text: Column, fields: StructType) -> Column:
    """Parse the JSON values in `text`, plus a sentinel object, into the array `_WRAPPER_FIELD`.

    `from_json` ignores trailing content after an object, so the wrapper forces it to read through
    to the sentinel.
    """
    wrapped_text = F.concat(
        F.lit(f'{{"{_WRAPPER_FIELD}":['),
        text,
        F.lit(f',{{"{_WRAPPER_FIELD}":true}}]}}'),
    )
    element_schema = StructType(list(fields)).add(_WRAPPER_FIELD, "boolean")
    wrapper_schema = (
        StructType()
        .add(_WRAPPER_FIELD, ArrayType(element_schema))
        .add("_faulty", "string")
    )
    return F.from_json(wrapped_text, wrapper_schema, _STRICT_JSON_OPTIONS)


def _is_json_string(text: Column, path: str) -> Column:
    """Check whether the value at `path` is quoted, by prefixing every JSON string with a marker."""
    marked_names = [_STRING_MARKER + name for name in path.split(".")]
    schema = StringType()
    for name in reversed(marked_names):
        schema = StructType().add(name, schema)
    marked_text = F.regexp_replace(text, _JSON_STRING_PATTERN, f'"{_STRING_MARKER}$1')
    return reduce(getitem, marked_names, F.from_json(marked_text, schema)).startswith(
        _STRING_MARKER
    )


def _wire_type(data_type: DataType, paths: Iterable[str]) -> DataType:
    """Prune `data_type` to the fields in `paths`, replacing timestamp types with strings."""
    if not isinstance(data_type, StructType):
        return StringType() if isinstance(data_type, TimestampType) else data_type
    subpaths_by_field = defaultdict(list)
    for path in paths:
        name, _, subpath = path.partition(".")
        subpaths_by_field[name].append(subpath)
    pruned = StructType()
    for name, subpaths in subpaths_by_field.items():
        pruned.add(name, _wire_type(data_type[name].dataType, subpaths))
    return pruned
