"""The archive text format: one comma-delimited UTF-8 line per row.

A NULL is written ``\\N``.  Inside a value a backslash, comma, LF or CR is
written ``\\\\``, ``\\,``, ``\\n`` or ``\\r``, so every record stays on one line
and splits at unescaped commas.  Dates are ``yyyy-MM-dd``; timestamps are
``yyyy-MM-dd HH:mm:ss`` with the fraction's trailing zeros dropped; nested
values are JSON text, with nulls written and a space between array items.  Encoding and decoding are Spark expressions, so
archives are written and read back in parallel, one line per row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegralType,
    MapType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tierline.sources.tables import OPENINGS_SCHEMA

NULL_TEXT = "\\N"
JSON_OPTIONS = {"ignoreNullFields": "false"}
# An escaped backslash pair is swapped for this two-character mark while a
# line is split, so a comma after an escaped backslash still separates fields.
_PAIR_MARK = "\\b"
# Then escaped commas are swapped too, for what no line holds.  All commas left
# separate fields, and Spark splits at a plain character without a pattern.
_COMMA_MARK = "\\\n"

_DATE_TEXT = r"^\d{4}-\d{2}-\d{2}\z"
_TIMESTAMP_TEXT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?\z"
_INTEGER_TEXT = r"^[+-]?\d+\z"
_DECIMAL_TEXT = r"^[+-]?(\d+(\.\d*)?|\.\d+)\z"


def escape(text: Column) -> Column:
    """Escape backslash, comma, LF and CR; NULL becomes ``\\N``."""
    out = text
    for plain, written in (("\\", r"\\"), (",", r"\,"), ("\n", r"\n"), ("\r", r"\r")):
        out = F.replace(out, F.lit(plain), F.lit(written))
    return F.coalesce(out, F.lit(NULL_TEXT))


def _timestamp_text(ts: Column) -> Column:
    full = F.date_format(ts, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    return F.rtrim(F.rtrim(full, F.lit("0")), F.lit("."))


def _value_text(col: Column, dtype: DataType) -> Column:
    if isinstance(dtype, ArrayType):
        items = F.transform(col, lambda item: F.to_json(F.array(item), JSON_OPTIONS))
        bare = F.transform(items, lambda text: F.substring(text, F.lit(2), F.length(text) - 2))
        return F.concat(F.lit("["), F.array_join(bare, ", "), F.lit("]"))
    if isinstance(dtype, (StructType, MapType)):
        return F.to_json(col, JSON_OPTIONS)
    if isinstance(dtype, DateType):
        return F.date_format(col, "yyyy-MM-dd")
    if isinstance(dtype, (TimestampNTZType, TimestampType)):
        return _timestamp_text(col)
    return col.cast("string")


def encode_line(schema: StructType) -> Column:
    """The archive line of a row with ``schema``'s columns, in schema order."""
    return F.concat_ws(",", *[escape(_value_text(F.col(f.name), f.dataType)) for f in schema.fields])


def split_fields(line: Column) -> Column:
    """Split a line at unescaped commas into fields that :func:`unescape` reads."""
    marked = F.replace(line, F.lit(r"\\"), F.lit(_PAIR_MARK))
    return F.split(F.replace(marked, F.lit(r"\,"), F.lit(_COMMA_MARK)), ",", -1)


def unescape(field: Column) -> Column:
    """A field of :func:`split_fields` to its value; exactly ``\\N`` is NULL."""
    out = field
    for written, plain in ((_COMMA_MARK, ","), (r"\n", "\n"), (r"\r", "\r"), (_PAIR_MARK, "\\")):
        out = F.replace(out, F.lit(written), F.lit(plain))
    return F.when(~field.contains("\\"), field).when(field != F.lit(NULL_TEXT), out)


def _parse(text: Column, dtype: DataType) -> Column:
    """Unescaped text as ``dtype``, NULL if it doesn't convert; JSON text with its value in a record (see :func:`_parsed`)."""
    if isinstance(dtype, StringType):
        return text
    if isinstance(dtype, (StructType, ArrayType, MapType)):
        return F.from_json(
            F.concat(F.lit('{"v":'), text, F.lit("}")),
            StructType().add("v", dtype).add("_corrupt", StringType()),
            {"columnNameOfCorruptRecord": "_corrupt", "mode": "PERMISSIVE"},
        )
    if isinstance(dtype, DateType):
        return F.when(text.rlike(_DATE_TEXT), text.try_cast("date"))
    if isinstance(dtype, (TimestampNTZType, TimestampType)):
        return F.when(text.rlike(_TIMESTAMP_TEXT), text.try_cast(dtype))
    if isinstance(dtype, IntegralType):
        return F.when(text.rlike(_INTEGER_TEXT), text.try_cast(dtype))
    if isinstance(dtype, DecimalType):
        return F.when(text.rlike(_DECIMAL_TEXT), text.try_cast(dtype))
    if isinstance(dtype, BooleanType):
        return F.when(text.isin("true", "false"), text.try_cast("boolean"))
    return text.try_cast(dtype)


def _parsed(text: Column, parsed: Column, dtype: DataType) -> tuple[Column, Column]:
    """The value in what :func:`_parse` made of a text, and whether the text converts (NULL always does)."""
    if isinstance(dtype, (StructType, ArrayType, MapType)):
        return parsed["v"], text.isNull() | (parsed.isNotNull() & parsed["_corrupt"].isNull())
    return parsed, text.isNull() | parsed.isNotNull()


def decode_lines(lines: DataFrame, schema: StructType, line_col: str = "line", keep: list[str] | None = None) -> DataFrame:
    """Decode archive lines into typed rows plus ``_reason``.

    ``_reason`` is NULL for a well-formed line, ``field_count`` when the line
    does not have one field per column, else ``bad_value``.  Columns named in
    ``keep`` are carried through.

    The split fields and the parsed values each come out of a generator, so
    every value is parsed once a line: neither the check whether it converts
    nor a later filter on ``_reason`` can repeat the work.
    """
    keep = keep or []
    n = len(schema.fields)
    fields, record = "_fields", "_record"
    while {fields, record} & set(keep):
        fields, record = fields + "_", record + "_"
    texts = F.transform(split_fields(F.col(line_col)), unescape)
    split = lines.select(*keep, F.explode(F.array(texts)).alias(fields))
    found = [F.get(F.col(fields), F.lit(i)) for i in range(n)]
    parsed = F.struct(*[_parse(text, f.dataType).alias(f"_{i}") for i, (text, f) in enumerate(zip(found, schema.fields))])
    read = split.select(*keep, fields, F.explode(F.array(parsed)).alias(record))
    pairs = [_parsed(text, F.col(record)[f"_{i}"], f.dataType) for i, (text, f) in enumerate(zip(found, schema.fields))]
    converts = reduce(Column.__and__, [F.coalesce(ok, F.lit(False)) for _, ok in pairs])
    reason = F.when(F.size(fields) != n, F.lit("field_count")).when(~converts, F.lit("bad_value"))
    return read.select(*keep, *[value.alias(f.name) for (value, _), f in zip(pairs, schema.fields)], reason.alias("_reason"))


def openings_schema() -> StructType:
    """The managed fact table's schema as a StructType."""
    return StructType.fromDDL(OPENINGS_SCHEMA)


def read_archive_lines(lines: DataFrame) -> DataFrame:
    """Well-formed archive lines as typed openings rows with ``line_id`` and ``archive_path``."""
    schema = openings_schema()
    decoded = decode_lines(lines, schema, keep=["line_id", "archive_path"])
    return decoded.filter(F.col("_reason").isNull()).drop("_reason")


def rewrite_archive_lines(lines: DataFrame) -> DataFrame:
    """Well-formed lines written anew from their typed values, and whether that gives the ``same`` line.

    Trailing zeros in the fraction of the line's timestamp don't count.
    """
    schema = openings_schema()
    decoded = decode_lines(lines, schema, keep=["line_id", "line"]).filter(F.col("_reason").isNull())
    stamped = r"^((?:(?:[^,\\]++|\\.)*+,){3}[0-9-]{10} [0-9:]{8})"
    line = F.regexp_replace("line", stamped + r"\.0+,", "$1,")
    line = F.regexp_replace(line, stamped + r"(\.[0-9]*[1-9])0+,", "$1$2,")
    return decoded.select("line_id", encode_line(schema).alias("rewritten"), line.alias("_line")).select(
        "line_id", "rewritten", (F.col("rewritten") == F.col("_line")).alias("same")
    )


def bad_archive_lines(lines: DataFrame) -> DataFrame:
    """Lines that do not read back as rows, with the reason."""
    schema = openings_schema()
    decoded = decode_lines(lines, schema, keep=["line_id", "archive_path", "line_no"])
    return decoded.filter(F.col("_reason").isNotNull()).select(
        "line_id", "archive_path", "line_no", F.col("_reason").alias("reason")
    )
