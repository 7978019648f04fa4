"""Decoding and encoding of message payloads, text and times.

All helpers return ``Column`` expressions built from Spark's own functions, so they stay
JVM-side and inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# JSON scalar kinds a declared field may take; anything else in that field reads as null.
STRING = "string"
NUMBER = "number"

_NUMBER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"

# Text layouts accepted by the strict parsers.
#: White space that JSON allows, then an object.
OBJECT_START = r"^[ \t\r\n]*\{"
TIMESTAMP_LAYOUT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"
DATE_LAYOUT = r"^\d{4}-\d{2}-\d{2}\z"
INTEGER_LAYOUT = r"^[+-]?[0-9]+\z"
NUMBER_LAYOUT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
#: Bytes of JSON text up to which the parser is sure to have room for the result.
MAX_JSON_BYTES = 100_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_single_json(text: Column | str) -> Column:
    """The text parsed as exactly one JSON value (a VARIANT), or null.

    Spark's JSON parser stops after the first value, so ``[1]]`` or ``{"a": 1} x`` would
    parse.  The text is parsed inside ``[`` … ``,0]`` instead: it is one value exactly when
    the result has two elements and the second is the sentinel 0.
    """
    return _first_of_wrapped(_wrapped(_col(text)))


def _wrapped(t: Column) -> Column:
    """The parsed text, or null if it is broken.

    A text too large to parse is no broken text: it fails the job.  The reader of
    ``from_json``, which only splits the outer array here, has no limit and tells them apart.
    """
    text = F.concat(F.lit("["), t, F.lit(",0]"))
    whole = F.from_json(text, "array<string>").isNotNull()
    too_large = F.when(F.octet_length(t) > MAX_JSON_BYTES, F.when(whole, F.raise_error(F.lit("a JSON text is too large to parse"))))
    return F.coalesce(F.try_parse_json(text), too_large)


def allow_repeated_names(spark: SparkSession) -> None:
    """Of fields with equal names in one JSON object, the last one counts."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def _first_of_wrapped(wrapped: Column) -> Column:
    second = F.try_variant_get(wrapped, "$[1]", "string")
    third = F.variant_get(wrapped, "$[2]", "variant")
    one_value = (second == F.lit("0")) & third.isNull()
    return F.when(one_value, F.variant_get(wrapped, "$[0]", "variant"))


def bytes_to_text(c: Column | str) -> Column:
    """Binary message bytes as UTF-8 text; invalid sequences become U+FFFD, null stays null."""
    return F.make_valid_utf8(_col(c).cast("string"))


def object_fields(parsed: Column, text: Column, fields: Mapping[str, str]) -> Column:
    """Typed fields of an already parsed JSON value (see ``decode_json``)."""
    is_object = parsed.isNotNull() & text.rlike(OBJECT_START)
    members = []
    for name, kind in fields.items():
        path = "$." + name if name.isidentifier() else "$['" + name + "']"
        member_type = F.schema_of_variant(F.variant_get(parsed, path, "variant"))
        if kind == STRING:
            value = F.when(is_object & (member_type == "STRING"), F.variant_get(parsed, path, "string"))
        elif kind == NUMBER:
            value = F.when(is_object & member_type.rlike(_NUMBER_TYPES), F.try_variant_get(parsed, path, "double"))
        else:
            raise ValueError(f"unknown JSON field kind {kind!r}")
        members.append(value.alias(name))
    return F.when(text.isNull() | (text == ""), F.lit(None)).otherwise(F.struct(*members))


def json_object(text: Column | str, fields: Mapping[str, str]) -> Column:
    """Parse text as one JSON object and pick typed fields by exact, case-sensitive name.

    ``fields`` maps a name to ``"string"`` or ``"number"``.  A field that is absent, JSON null
    or of another JSON type is null (a quoted number is not a number).  Null or empty text
    gives a null struct; any other text that is not one JSON object (broken, truncated, an
    array, a scalar, or followed by more text) gives a struct whose fields are all null.
    Prefer ``decode_json`` on a DataFrame: it parses each row once.
    """
    t = _col(text)
    return object_fields(parse_single_json(t), t, fields)


def decode_json(df: DataFrame, text: Column | str, fields: Mapping[str, str], out: str) -> DataFrame:
    """Add column ``out``: ``text`` decoded as ``json_object`` does, parsing each row once.

    The parse is staged in its own projection and the decoded struct leaves through a
    one-element ``explode``.  Filters on decoded fields therefore stay above the generator
    instead of being pushed down with the parse inlined into every predicate.
    """
    allow_repeated_names(df.sparkSession)
    t = _col(text)
    staged = df.withColumn("_json_text", t).withColumn("_json_wrapped", _wrapped(F.col("_json_text")))
    parsed = staged.withColumn("_json", _first_of_wrapped(F.col("_json_wrapped"))).drop("_json_wrapped")
    keep = [c for c in parsed.columns if c not in ("_json", "_json_text")]
    decoded = F.explode(F.array(object_fields(F.col("_json"), F.col("_json_text"), fields)))
    return parsed.select(*keep, decoded.alias(out))


def json_encode(fields: Mapping[str, Column]) -> Column:
    """One JSON object text from named columns; null columns are left out of the object."""
    return F.to_json(F.struct(*[c.alias(n) for n, c in fields.items()]))


def parse_strict_timestamp(text: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text naming a real time, read as a UTC wall-clock TIMESTAMP_NTZ.

    Other layouts, fractions, zones, numbers, impossible times and empty text give null.
    """
    t = _col(text)
    return F.when(t.rlike(TIMESTAMP_LAYOUT), t.try_cast("timestamp_ntz"))


def parse_strict_date(text: Column | str) -> Column:
    """``yyyy-MM-dd`` text naming a real date, as DATE; anything else is null."""
    t = _col(text)
    return F.when(t.rlike(DATE_LAYOUT), t.try_cast("date"))


def is_whole_integer(text: Column | str) -> Column:
    """True when text is a whole base-10 integer that fits 64 bits."""
    t = _col(text)
    return t.rlike(INTEGER_LAYOUT) & t.try_cast("bigint").isNotNull()


def utc_wall_clock(ts: Column | str) -> Column:
    """A TIMESTAMP as TIMESTAMP_NTZ wall-clock time in UTC (sessions run in UTC)."""
    return _col(ts).cast("timestamp_ntz")


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a TIMESTAMP or TIMESTAMP_NTZ."""
    return F.to_date(utc_wall_clock(ts))


def exact_parts(c: Column | str) -> dict[str, Column]:
    """A double split into parts whose sums are exact: the decimal of its shortest text form, as
    ``whole`` and ``fraction``.  Values of 1e28 and more, infinite ones and NaN are the ``rest``."""
    x = _col(c)
    small = x.try_cast("decimal(38,18)")
    fraction = small % F.lit(1)
    whole = F.coalesce((small - fraction).cast("decimal(28,0)"), x.try_cast("decimal(28,0)"))
    return {"whole": whole, "fraction": fraction, "rest": F.when(whole.isNull(), x)}


def joined_parts(whole: Column, fraction: Column, rest: Column) -> Column:
    """The sum whose ``exact_parts`` were summed one by one, rounded once to the nearest double."""
    fraction = F.coalesce(fraction, F.lit(0))
    exact = F.coalesce((whole.try_cast("decimal(19,0)") + fraction).cast("double"), whole.cast("double") + fraction.cast("double"))
    return F.coalesce(exact + rest, exact, rest)


def exact_sum(c: Column | str) -> Column:
    """Sum of doubles that does not depend on row order, null when every value is null.

    Only values of 1e28 and more are summed as doubles (see ``exact_parts``).
    """
    return joined_parts(*[F.sum(part) for part in exact_parts(c).values()])


def is_json_object(text: Column | str) -> Column:
    """True when the text parses as JSON and is an object."""
    t = _col(text)
    return F.coalesce(parse_single_json(t).isNotNull() & t.rlike(OBJECT_START), F.lit(False))
