"""Parsing raw text into typed rows, with the rows that do not parse set aside.

All checks are JVM expressions (``split``, ``regexp``, ``try_cast``,
``from_json``), so parsing is one narrow, codegen'd pass over the input: no
shuffle, no Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.functions.dates import parse_utc_timestamp

# A plain decimal number: optional sign, digits with an optional fraction (or a
# leading point), optional exponent. No spaces, no NaN or Infinity words.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def as_decimal_number(col: Column) -> Column:
    """The text as a double when it reads wholly as a decimal number, else NULL."""
    return F.when(col.rlike(DECIMAL_PATTERN), col.try_cast("double"))


def split_fields(df: DataFrame, col: str, schema: T.StructType, sep: str = ",",
                 trim: bool = True) -> DataFrame:
    """Split a column of delimited lines into typed columns by position.

    Not quote-aware. Missing or malformed fields give NULL (``try_cast``).
    """
    parts = F.split(F.col(col), sep, -1)
    out = []
    for i, f in enumerate(schema.fields):
        v = F.get(parts, i)
        if trim:
            v = F.trim(v)
        out.append(v.try_cast(f.dataType).alias(f.name) if not isinstance(f.dataType, T.StringType)
                   else v.alias(f.name))
    return df.select(*[c for c in df.columns if c != col], *out)


# ---------------------------------------------------------------- feed lines

MEASURES = ["sepal_length", "sepal_width", "petal_length", "petal_width"]


def parse_feed(lines: DataFrame, value_col: str = "value",
               ts_format: str = "yyyy-MM-dd HH:mm:ss") -> DataFrame:
    """Add the parsed fields of ``sepal_length,sepal_width,petal_length,petal_width,species,ts``
    lines and a ``_valid`` flag.

    A line is valid when it has at least six comma-separated fields; after
    trimming, the first four read as decimal numbers, the species is not empty
    and the sixth is a UTC timestamp in ``ts_format``. Later fields are ignored.
    """
    parts = F.split(F.col(value_col), ",", -1)
    fields = {m: as_decimal_number(F.trim(F.get(parts, i))) for i, m in enumerate(MEASURES)}
    species = F.trim(F.get(parts, 4))
    event_time = parse_utc_timestamp(F.trim(F.get(parts, 5)), ts_format)
    valid = (F.size(parts) >= 6) & (F.length(species) > 0) & event_time.isNotNull()
    for v in fields.values():
        valid = valid & v.isNotNull()
    return lines.withColumns({**fields, "species": species, "event_time": event_time,
                              "_valid": F.coalesce(valid, F.lit(False))})


def feed_records(lines: DataFrame, value_col: str = "value") -> tuple[DataFrame, DataFrame]:
    """(valid typed records, invalid raw lines). Both keep ``line_id``."""
    parsed = parse_feed(lines, value_col)
    good = parsed.where("_valid").select("line_id", *MEASURES, "species", "event_time")
    bad = parsed.where(~F.col("_valid")).select(*lines.columns)
    return good, bad


# ---------------------------------------------------------- scoring requests

BUDGET_FIELDS = [("TV", "tv"), ("Radio", "radio"), ("Newspaper", "newspaper")]


def validate_requests(requests: DataFrame, body_col: str = "body",
                      fields: Sequence[tuple[str, str]] = BUDGET_FIELDS) -> DataFrame:
    """Add ``status`` ('valid' or 'rejected') and one double column per required field.

    The body must be a JSON object holding every field (names exact). Each value
    must be a JSON number, or a JSON string that reads wholly as a decimal
    number. Reading the fields as text keeps the JSON literal of a number and
    the content of a string, so both can be checked by one pattern; objects,
    arrays, booleans and other text fail it. Extra fields are ignored; a body
    that is not one well-formed JSON object (for example truncated) is rejected
    as a whole, never half-read.
    """
    schema = T.StructType([T.StructField(src, T.StringType()) for src, _ in fields]
                          + [T.StructField("_corrupt_record", T.StringType())])
    alone = F.try_parse_json(F.concat(F.lit("["), body_col, F.lit("]")))  # anything after the object breaks or lengthens the array
    whole = F.col(body_col).rlike(r"^\s*\{") & alone.isNotNull() & F.try_variant_get(alone, "$[1]", "variant").isNull()
    obj = F.when(whole, F.from_json(F.trim(F.translate(F.col(body_col), "\r\n\t", "   ")), schema, {
        "mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record", "allowSingleQuotes": "false"}))
    values = {dst: as_decimal_number(obj.getField(src)) for src, dst in fields}
    ok = obj.getField("_corrupt_record").isNull()
    for v in values.values():
        ok = ok & v.isNotNull()
    ok = F.coalesce(ok, F.lit(False))
    out = requests.withColumn("_ok", ok)
    out = out.withColumns({dst: F.when(F.col("_ok"), values[dst]) for _, dst in fields})
    return out.withColumn("status", F.when(F.col("_ok"), "valid").otherwise("rejected")).drop("_ok")


# ------------------------------------------------------------- field mapping

def apply_field_mapping(df: DataFrame, mapping: dict[str, str],
                        date_format: str = "yyyy-MM-dd HH:mm:ss") -> tuple[DataFrame, DataFrame]:
    """Conform text columns to an index mapping; return (conformed rows, rejected rows).

    Field kinds: ``keyword`` and ``text`` keep the text; ``integer``, ``long``,
    ``float`` and ``double`` convert with ``try_cast``; ``date`` reads
    ``date_format`` as UTC. A row is rejected when a non-NULL value does not
    convert; NULLs stay NULL. The rejects keep the raw text and name the failing
    fields.
    """
    kinds = {"keyword": None, "text": None, "integer": "int", "long": "bigint", "float": "float",
             "double": "double"}
    converted: dict[str, Column] = {}
    for name, kind in mapping.items():
        raw = F.col(name).cast("string")
        if kind == "date":
            converted[name] = parse_utc_timestamp(raw, date_format)
        elif kind in kinds:
            converted[name] = raw if kinds[kind] is None else raw.try_cast(kinds[kind])
        else:
            raise ValueError(f"unknown field kind {kind!r} for {name}")
    staged = df.withColumns({f"_conv_{n}": c for n, c in converted.items()})
    failed = F.concat_ws(",", *[F.when(F.col(n).isNotNull() & F.col(f"_conv_{n}").isNull(), F.lit(n))
                                for n in converted])
    marked = staged.withColumn("_failed", failed)
    good = marked.where(F.col("_failed") == "").select(
        *[F.col(f"_conv_{c}").alias(c) if c in converted else F.col(c) for c in df.columns])
    bad = marked.where(F.col("_failed") != "").select(
        *df.columns, F.col("_failed").alias("failed_fields"))
    return good, bad
