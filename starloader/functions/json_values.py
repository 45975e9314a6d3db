"""Column expressions over JSON text: value kinds, canonical value text, wrappers.

Documents arrive as JSON text. Two parses of the same text are combined:

* ``map<string,variant>`` keeps the top-level fields in document order and tells
  the exact kind of every value (string versus number versus object);
* ``map<string,string>`` keeps nested objects and arrays as their original text,
  with keys in document order, and renders numbers the way they were typed
  (``2.0`` stays a float, ``2`` an integer).

All expressions are built-in Spark functions, so they run inside whole-stage
code generation with no Python on the hot path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A timestamp written as text: date, space, time, up to six fraction digits.
TIMESTAMP_TEXT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?$"
INTEGER_TEXT = r"^-?\d+$"

KINDS = ("boolean", "integer", "float", "timestamp", "string", "object", "array")

EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def variant_fields(text: Column) -> Column:
    """``map<string,variant>`` of an object's top-level fields, in document order."""
    return F.from_json(text, "map<string,variant>")


def text_fields(text: Column) -> Column:
    """``map<string,string>``: nested objects and numbers keep their original text."""
    return F.from_json(text, "map<string,string>")


def is_json(text: Column) -> Column:
    """True when ``text`` is valid JSON (objects with repeated keys included)."""
    return F.json_object_keys(text).isNotNull() | F.try_parse_json(text).isNotNull()


def json_quote(text: Column) -> Column:
    """A string as a JSON string literal, quotes and escapes included."""
    return F.regexp_extract(F.to_json(F.array(text)), r"^\[(.*)\]$", 1)


def variant_type(v: Column) -> Column:
    return F.schema_of_variant(v)


def object_keys(raw: Column) -> Column:
    return F.json_object_keys(raw)


def _single_key(raw: Column, key: str) -> Column:
    keys = object_keys(raw)
    return (F.size(keys) == 1) & (keys[0] == F.lit(key))


def is_timestamp_text(s: Column) -> Column:
    """Text that reads as a valid wall-clock date-time, with up to 6 fraction digits."""
    return s.rlike(TIMESTAMP_TEXT) & text_to_ntz(s).isNotNull()


def text_to_ntz(s: Column) -> Column:
    """Wall-clock text ``YYYY-MM-DD hh:mm:ss[.ffffff]`` to ``TIMESTAMP_NTZ``; null if invalid."""
    return F.when(s.rlike(TIMESTAMP_TEXT), s.try_cast("timestamp_ntz"))


def millis_to_ntz(ms: Column) -> Column:
    """UTC epoch milliseconds to a ``TIMESTAMP_NTZ`` wall clock, whatever the session zone."""
    return F.timestamp_add("MILLISECOND", ms, F.expr(EPOCH_NTZ))


def instant_to_utc_ntz(ts: Column) -> Column:
    """An instant (``TIMESTAMP``) as its UTC wall clock (``TIMESTAMP_NTZ``)."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), F.expr(EPOCH_NTZ))


def value_kind(v: Column, raw: Column) -> Column:
    """Kind of one JSON value: null, boolean, integer, float, timestamp, string, object, array.

    ``v`` is the value as a variant and ``raw`` its text from the string-map
    parse. Wrappers count as their content: ``{"$numberLong": s}`` is an
    integer, ``{"$date": ...}`` a timestamp and ``{"$oid": h}`` a string. A
    variant that is SQL null (field absent) gives null as well.
    """
    t = variant_type(v)
    s = F.variant_get(v, "$", "string")
    numeric = t.startswith("BIGINT") | t.startswith("INT") | t.startswith("SMALLINT") | \
        t.startswith("TINYINT") | t.startswith("DECIMAL") | t.startswith("DOUBLE") | t.startswith("FLOAT")
    return (
        F.when(v.isNull() | (t == "VOID"), F.lit(None).cast("string"))
        .when(t == "BOOLEAN", "boolean")
        .when(numeric & raw.rlike(INTEGER_TEXT), "integer")
        .when(numeric, "float")
        .when(t == "STRING", F.when(is_timestamp_text(s), "timestamp").otherwise("string"))
        .when(t.startswith("OBJECT") & _single_key(raw, "$numberLong"), "integer")
        .when(t.startswith("OBJECT") & _single_key(raw, "$date"), "timestamp")
        .when(t.startswith("OBJECT") & _single_key(raw, "$oid"), "string")
        .when(t.startswith("OBJECT"), "object")
        .when(t.startswith("ARRAY"), "array")
        .otherwise("string")
    )


def value_json(v: Column, raw: Column) -> Column:
    """Canonical JSON text of one value: strings quoted, everything else as typed.

    Objects and arrays keep their original key order; an explicit null is the
    text ``null``. Null when the field is absent.
    """
    t = variant_type(v)
    return (
        F.when(v.isNull(), F.lit(None).cast("string"))
        .when(t == "VOID", F.lit("null"))
        .when(t == "STRING", F.to_json(v))
        .otherwise(raw)
    )


def kind_of_json(text: Column) -> Column:
    """``value_kind`` for a value held as JSON text."""
    wrapped = F.concat(F.lit('{"v":'), text, F.lit("}"))
    return value_kind(variant_fields(wrapped)["v"], text_fields(wrapped)["v"])


def json_string_value(text: Column) -> Column:
    """The content of a JSON string literal; null for any other JSON value."""
    # Only what starts like a string is parsed.
    wrapped = F.when(text.rlike(r'^\s*"'), F.concat(F.lit('{"v":'), text, F.lit("}")))
    v = variant_fields(wrapped)["v"]
    return F.when(variant_type(v) == "STRING", F.variant_get(v, "$", "string"))


def id_text(v: Column) -> Column:
    """Document id text from an ``_id`` variant.

    ``{"$oid": h}`` gives ``h``, a string gives itself, anything else its
    compact JSON text. A JSON null or a missing id gives null.
    """
    t = variant_type(v)
    return (
        F.when(v.isNull() | (t == "VOID"), F.lit(None).cast("string"))
        .when(t == "STRING", F.variant_get(v, "$", "string"))
        .when(t == "OBJECT<`$oid`: STRING>", F.variant_get(v, '$["$oid"]', "string"))
        .otherwise(F.to_json(v))
    )


def doc_id_of(text: Column) -> Column:
    """Document id of a JSON document text, from its ``_id`` field."""
    return id_text(variant_fields(text)["_id"])


# --- typed reads of JSON value text -------------------------------------------------

_NUMBER_LONG = r'^\{\s*"\$numberLong"\s*:\s*"(-?\d+)"\s*\}$'
_DATE_MILLIS = r'^\{\s*"\$date"\s*:\s*(-?\d+)\s*\}$'
_DATE_TEXT = r'^\{\s*"\$date"\s*:\s*"([^"]*)"\s*\}$'


def iso_to_ntz(s: Column) -> Column:
    """ISO-8601 text (``2021-01-01T00:00:00Z``, with or without zone) to a UTC wall clock."""
    inst = F.try_to_timestamp(s)
    return F.when(inst.isNotNull(), instant_to_utc_ntz(inst))


def json_to_bigint(text: Column) -> Column:
    """A JSON integer or ``{"$numberLong": s}`` as ``BIGINT``; null for anything else."""
    digits = F.when(text.rlike(INTEGER_TEXT), text).otherwise(
        F.nullif(F.regexp_extract(text, _NUMBER_LONG, 1), F.lit("")))
    return digits.try_cast("bigint")


def json_to_double(text: Column) -> Column:
    """A JSON number (or ``$numberLong``) as ``DOUBLE``; null for anything else."""
    number = F.when(text.rlike(r"^-?\d+(\.\d+)?([eE][+-]?\d+)?$"), text).otherwise(
        F.nullif(F.regexp_extract(text, _NUMBER_LONG, 1), F.lit("")))
    return number.try_cast("double")


def json_to_boolean(text: Column) -> Column:
    return F.when(text == "true", F.lit(True)).when(text == "false", F.lit(False))


def json_to_ntz(text: Column) -> Column:
    """Timestamp text (wall clock, no zone) or ``{"$date": ms | iso}`` as ``TIMESTAMP_NTZ``."""
    s = json_string_value(text)
    ms = F.nullif(F.regexp_extract(text, _DATE_MILLIS, 1), F.lit("")).try_cast("bigint")
    iso = F.nullif(F.regexp_extract(text, _DATE_TEXT, 1), F.lit(""))
    return (
        F.when(s.isNotNull(), text_to_ntz(s))
        .when(ms.isNotNull(), millis_to_ntz(ms))
        .when(iso.isNotNull(), iso_to_ntz(iso))
    )


def json_to_text(text: Column) -> Column:
    """A JSON string as its content; any other non-null value as its JSON text."""
    s = json_string_value(text)
    return F.when(text.isNull() | (text == "null"), F.lit(None).cast("string")).when(
        s.isNotNull(), s).otherwise(text)


def json_to_type(text: Column, data_type: str) -> Column:
    """Read JSON value text as one of the column types of the type lattice."""
    if data_type == "bigint":
        return json_to_bigint(text)
    if data_type == "double":
        return json_to_double(text)
    if data_type == "boolean":
        return json_to_boolean(text)
    if data_type == "timestamp":
        return json_to_ntz(text)
    return json_to_text(text)


# --- extended JSON ------------------------------------------------------------------

_OID_WRAPPER = r'\{\s*"\$oid"\s*:\s*("(?:[^"\\]|\\.)*")\s*\}'
_LONG_WRAPPER = r'\{\s*"\$numberLong"\s*:\s*"(-?\d+)"\s*\}'
_DATE_WRAPPER = r'\{\s*"\$date"\s*:\s*(-?\d+|"[^"]*")\s*\}'


def unwrap_extended_json(text: Column) -> Column:
    """Replace extended-JSON wrappers, at any depth, by plain values.

    ``{"$oid": h}`` becomes the string ``h``, ``{"$numberLong": s}`` the
    integer ``s`` and ``{"$date": v}`` the UTC text ``YYYY-MM-DD hh:mm:ss.ffffff``
    (``v`` in epoch milliseconds or ISO-8601 text). The rewrite works on the
    text, so key order and everything else stay as written.
    """
    step = F.regexp_replace(text, _OID_WRAPPER, "$1")
    step = F.regexp_replace(step, _LONG_WRAPPER, "$1")
    wrappers = F.array_distinct(F.regexp_extract_all(step, F.lit(_DATE_WRAPPER), F.lit(0)))

    def formatted(w: Column) -> Column:
        inner = F.regexp_extract(w, _DATE_WRAPPER, 1)
        ms = F.when(inner.rlike(r"^-?\d+$"), inner.try_cast("bigint"))
        iso = F.when(inner.startswith('"'), F.regexp_extract(inner, r'^"(.*)"$', 1))
        ntz = F.coalesce(millis_to_ntz(ms), iso_to_ntz(iso))
        return F.when(ntz.isNotNull(), json_quote(F.date_format(ntz, "yyyy-MM-dd HH:mm:ss.SSSSSS"))).otherwise(w)

    return F.aggregate(wrappers, step, lambda acc, w: F.replace(acc, w, formatted(w)))


def object_without(doc: Column, field: str) -> Column:
    """JSON object text of ``doc`` with one top-level field removed, other fields in order."""
    vm = variant_fields(doc)
    tm = text_fields(doc)
    keys = F.filter(F.map_keys(vm), lambda k: k != F.lit(field))
    body = F.array_join(F.transform(keys, lambda k: F.concat(json_quote(k), F.lit(":"), value_json(vm[k], tm[k]))), ",")
    return F.when(vm.isNotNull(), F.concat(F.lit("{"), body, F.lit("}")))


def canonical_json(text: Column) -> Column:
    """JSON text with object keys sorted and numbers normalised, for equality as parsed JSON."""
    return F.coalesce(F.to_json(F.try_parse_json(text)), text)
