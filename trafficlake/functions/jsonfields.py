"""Strict JSON decoding of readings, as Spark column expressions.

Messages and raw-zone lines are parsed with Spark's ``try_parse_json`` into a
``VARIANT`` and each reading field is read by exact name according to the JSON
kind of its value:

* text fields take a JSON string unchanged, or the text of a JSON number
  (:func:`quote_text_numbers` keeps it as written, such as ``1.50``);
* ``vehicle_count`` and ``occupancy_rate`` take a JSON integer within 32-bit
  range (a fraction such as ``1.0`` or ``42.5`` is not an integer);
* ``average_speed`` takes any JSON number, as a double.

Any other kind (string digits, booleans, objects, arrays, too-large integers)
gives NULL for that field and marks the record as carrying a wrong kind.  A
JSON ``null`` or a missing field gives NULL without a mark.

The variant parser is strict (no single quotes, NaN, leading zeros or raw
control characters) but stops after the first complete value.  To require
that the text is exactly one value, the text is parsed inside a two-element
array whose second element is a sentinel string: ``[<text>,"<sentinel>"]``.
Trailing text either breaks that parse or changes the array's shape.  An
object that repeats a key is not accepted.

A variant holds at most some ten megabytes, so a line with an array of readings
is parsed to one variant for each element (:func:`line_items`).
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from trafficlake.schema import DOUBLE_FIELDS, INT_FIELDS, READING_COLUMNS, TEXT_FIELDS

# Second element of the wrapping array; the JSON escapes make a clash with real text implausible.
_SENTINEL = "\\u0000end-of-record\\u0000"
_SENTINEL_VALUE = "\u0000end-of-record\u0000"

# A text field's key and the JSON number after it.  An escaped quote before the key is part of a string.
_TEXT_NUMBER = (
    r'(?<!\\)("(?:' + "|".join(TEXT_FIELDS) + r')"\s*:\s*)'
    r"(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)(?=\s*[,}])"
)

# Kind names reported by schema_of_variant.
INTEGER_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT")
FLOAT_KINDS = ("FLOAT", "DOUBLE")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utf8_text(binary) -> Column:
    """The bytes as text when they are valid UTF-8, else NULL."""
    return F.try_validate_utf8(_col(binary).cast("string"))


def parse_single_value(text) -> Column:
    """VARIANT of the text when it is exactly one strict JSON value
    (white space around it allowed), else NULL."""
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), _col(text), F.lit(',"' + _SENTINEL + '"]'))
    )
    ok = (F.array_size(F.try_variant_get(wrapped, "$", "array<variant>")) == 2) & (
        F.try_variant_get(wrapped, "$[1]", "string") == F.lit(_SENTINEL_VALUE)
    )
    return F.when(ok, F.try_variant_get(wrapped, "$[0]", "variant"))


def quote_text_numbers(text) -> Column:
    """The JSON text with numbers in text fields turned into strings, digit for digit."""
    return F.regexp_replace(_col(text), _TEXT_NUMBER, '$1"$2"')


def parse_reading(text) -> Column:
    """Like :func:`parse_single_value`, for text that holds a reading."""
    return parse_single_value(quote_text_numbers(text))


def line_items(line) -> Column:
    """The VARIANT values a raw-zone line holds: an array's elements, or the line's one object.

    NULL when the line is neither, or not strict JSON.
    """
    quoted = quote_text_numbers(line)
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    wrapped = F.concat(F.lit("["), quoted, F.lit(',["' + _SENTINEL + '"]]'))

    def alone(parts):
        is_last = F.try_variant_get(parts[1][0], "$", "string") == F.lit(_SENTINEL_VALUE)
        return F.when((F.size(parts) == 2) & is_last, parts[0])

    # As arrays of one, so that transform parses the line once for all uses of its value.
    elements = F.transform(F.array(F.from_json(wrapped, "array<array<variant>>", strict)), alone)[0]
    single = F.transform(F.array(parse_single_value(quoted)), lambda v: F.when(is_object(v), F.array(v)))[0]
    return F.when(_col(line).rlike(r"^\s*\["), elements).otherwise(single)


def kind(v) -> Column:
    """JSON kind of a VARIANT value: 'OBJECT<...>', 'ARRAY<...>', 'STRING',
    'BIGINT', 'DECIMAL(p,s)', 'DOUBLE', 'BOOLEAN', 'VOID' for null, NULL for absent."""
    return F.schema_of_variant(_col(v))


def is_object(v) -> Column:
    return F.coalesce(kind(v).startswith("OBJECT"), F.lit(False))


def is_array(v) -> Column:
    return F.coalesce(kind(v).startswith("ARRAY"), F.lit(False))


def _is_number(k: Column) -> Column:
    return k.isin(*INTEGER_KINDS, *FLOAT_KINDS) | k.startswith("DECIMAL")


def _field(obj: Column, name: str) -> Column:
    return F.try_variant_get(obj, "$." + name, "variant")


def text_field(obj, name):
    """(value, wrong_kind) of a text field."""
    v = _field(_col(obj), name)
    k = kind(v)
    value = (
        F.when(k == "STRING", F.try_variant_get(v, "$", "string"))
        .when(_is_number(k), v.cast("string"))
    )
    wrong = k.isNotNull() & (k != "VOID") & (k != "STRING") & ~_is_number(k)
    return value, wrong


def int_field(obj, name):
    """(value, wrong_kind) of a 32-bit integer field."""
    v = _field(_col(obj), name)
    k = kind(v)
    value = F.when(k.isin(*INTEGER_KINDS), F.try_variant_get(v, "$", "int"))
    wrong = k.isNotNull() & (k != "VOID") & value.isNull()
    return value, wrong


def double_field(obj, name):
    """(value, wrong_kind) of a numeric field read as a double."""
    v = _field(_col(obj), name)
    k = kind(v)
    value = F.when(_is_number(k), F.try_variant_get(v, "$", "double"))
    wrong = k.isNotNull() & (k != "VOID") & ~_is_number(k)
    return value, wrong


def reading_fields(obj):
    """Columns of the eight reading fields of a VARIANT object, and a column
    that is true when any field holds a value of the wrong kind."""
    cols = {}
    wrongs = []
    for name in READING_COLUMNS:
        if name in TEXT_FIELDS:
            value, wrong = text_field(obj, name)
        elif name in INT_FIELDS:
            value, wrong = int_field(obj, name)
        else:
            assert name in DOUBLE_FIELDS
            value, wrong = double_field(obj, name)
        cols[name] = value
        wrongs.append(F.coalesce(wrong, F.lit(False)))
    any_wrong = wrongs[0]
    for w in wrongs[1:]:
        any_wrong = any_wrong | w
    return cols, any_wrong


def numeric_kinds_wrong(obj) -> Column:
    """True when vehicle_count or occupancy_rate is present, non-null and not a
    32-bit integer, or average_speed is present, non-null and not a number."""
    _, w1 = int_field(obj, "vehicle_count")
    _, w2 = int_field(obj, "occupancy_rate")
    _, w3 = double_field(obj, "average_speed")
    return F.coalesce(w1, F.lit(False)) | F.coalesce(w2, F.lit(False)) | F.coalesce(w3, F.lit(False))


def reading_struct(obj) -> Column:
    """The eight reading fields of a VARIANT object as one struct column."""
    cols, _ = reading_fields(obj)
    return F.struct(*[cols[n].alias(n) for n in READING_COLUMNS])


def reading_json(prefix: str = "") -> Column:
    """JSON object text of the eight reading columns, NULL written as null."""
    return F.to_json(
        F.struct(*[F.col(prefix + c).alias(c) for c in READING_COLUMNS]),
        {"ignoreNullFields": "false"},
    )
