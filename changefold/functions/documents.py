"""Document expressions: parse, shallow merge, epoch dates and code labels.

Documents have no declared schema, so they are handled as
``map<string, variant>``: one entry per top-level field, each value a VARIANT
that keeps its JSON type (an explicit JSON null is a variant null, distinct
from an absent field).  All of this runs inside the JVM; the lambdas of
``transform_values`` and ``map_zip_with`` are Spark expressions, not Python.

A VARIANT rewrites some numbers: ``1.0`` becomes ``1``, ``1e2`` becomes
``100.0`` and very long integers are rounded.  :func:`as_map` therefore keeps
every number that is not a plain integer as marked text, and :func:`to_text`
writes it back as it was.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

DOC_MAP = "map<string,variant>"

# Epoch milliseconds of 1583-01-01 and 10000-01-01 UTC, widened by two days so
# that any zone offset is still inside; the year test after conversion decides.
_MIN_MS = -12212553600000 - 2 * 86400000
_MAX_MS = 253402300800000 + 2 * 86400000


# Starts a string that stands for a number; Unicode reserves this code point for use inside programs.
NUMBER_MARK = "\ufdd0"
_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_PLAIN_INTEGER = r"(?:0|-?[1-9]\d{0,17}+)(?![\d.eE])"
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"
# From the end of the last match: what needs no mark, then one number that does.
_NEXT_NUMBER = rf'\G((?:[^"\d-]++|{_STRING}|{_PLAIN_INTEGER})*+)({_NUMBER})'


def mark_numbers(text: Column) -> Column:
    """Valid JSON text with every number but plain integers of up to 18 digits as a marked string."""
    return F.regexp_replace(text, _NEXT_NUMBER, f'$1"{NUMBER_MARK}$2"')


def as_map(text: Column) -> Column:
    """Valid JSON object text -> map<string, variant>, numbers kept as written (NULL for other JSON)."""
    return parsed_map(mark_numbers(text))


def parsed_map(text: Column) -> Column:
    """JSON object text -> map<string, variant> of parsed values, in which 1 and 1.0 are equal."""
    return F.try_parse_json(text).try_cast(DOC_MAP)


def to_text(doc: Column) -> Column:
    """map<string, variant> or variant -> JSON text, marked numbers as they were written."""
    return F.regexp_replace(F.to_json(doc), f'"{NUMBER_MARK}([^"]*)"', "$1")


def merge(left: Column, right: Column) -> Column:
    """Shallow merge of two document maps: every right field is set over left.

    An explicit JSON null on the right overrides; an absent field does not;
    nested objects and arrays are replaced whole.
    """
    return F.map_zip_with(left, right, lambda k, a, b: F.coalesce(b, a))


def merge_nullable(left: Column, right: Column) -> Column:
    """Like :func:`merge`, but a NULL side gives the other side."""
    return (F.when(left.isNull(), right)
            .when(right.isNull(), left)
            .otherwise(merge(left, right)))


def _marked_number(v: Column) -> Column:
    text = F.when(F.schema_of_variant(v) == "STRING", F.try_variant_get(v, "$", "string"))
    return F.when(text.startswith(NUMBER_MARK), F.substring(text, 2, 2_000_000_000))


def integer(doc: Column, field: str) -> Column:
    """A field of a document map as bigint; NULL unless it is a number without fraction or exponent."""
    v = F.try_element_at(doc, F.lit(field))
    text = _marked_number(v)
    return (F.when(F.schema_of_variant(v) == "BIGINT", F.try_variant_get(v, "$", "bigint"))
            .when(~text.rlike("[.eE]"), text.try_cast("bigint")))


def number(doc: Column, field: str) -> Column:
    """A field of a document map as double; NULL unless it is a number."""
    v = F.try_element_at(doc, F.lit(field))
    return (F.when(F.schema_of_variant(v) == "BIGINT", F.try_variant_get(v, "$", "double"))
            .otherwise(_marked_number(v).try_cast("double")))


def string(doc: Column, field: str) -> Column:
    """A field of a document map as text; NULL unless it is a string."""
    v = F.try_element_at(doc, F.lit(field))
    text = F.when(F.schema_of_variant(v) == "STRING", F.try_variant_get(v, "$", "string"))
    return F.when(~text.startswith(NUMBER_MARK), text)


def _zone_literal(zone: str) -> str:
    if not re.fullmatch(r"[A-Za-z0-9_+\-/:]+", zone):
        raise ValueError(f"bad time zone {zone!r}")
    return zone


def _epoch_parts(v: str, zone: str) -> tuple[str, str]:
    z = _zone_literal(zone)
    ms = f"try_variant_get({v}, '$', 'bigint')"
    in_range = f"CASE WHEN {ms} BETWEEN {_MIN_MS} AND {_MAX_MS} THEN {ms} END"
    local = (f"convert_timezone('UTC', '{z}', "
             f"timestampadd(MILLISECOND, {in_range}, TIMESTAMP_NTZ'1970-01-01 00:00:00'))")
    return ms, local


def epoch_date_converts_sql(v: str, zone: str) -> str:
    """SQL condition: the variant ``v`` is an epoch-ms date the rule converts.

    Only JSON integers outside the 32-bit range convert, and only when the
    resulting year lies in 1583..9999.  The date arithmetic sees NULL in place
    of an out-of-range value, in whatever order Spark evaluates the conditions.
    """
    ms, local = _epoch_parts(v, zone)
    return (f"(schema_of_variant({v}) = 'BIGINT' "
            f"AND ({ms} < -2147483648 OR {ms} > 2147483647) "
            f"AND coalesce(year({local}) BETWEEN 1583 AND 9999, false))")


def epoch_date_sql(v: str, zone: str) -> str:
    """SQL for one variant value: a convertible epoch-ms integer becomes yyyy-MM-dd text."""
    _, local = _epoch_parts(v, zone)
    return (f"CASE WHEN {epoch_date_converts_sql(v, zone)} "
            f"THEN cast(date_format({local}, 'yyyy-MM-dd') AS variant) ELSE {v} END")


def code_text_sql(v: str) -> str:
    """SQL for the lookup text of a coded value: strings as they are, numbers
    and booleans as written, objects and arrays as the empty string."""
    t = f"schema_of_variant({v})"
    return (f"CASE WHEN {t} = 'STRING' THEN replace(try_variant_get({v}, '$', 'string'), '{NUMBER_MARK}', '') "
            f"WHEN {t} LIKE 'OBJECT%' OR {t} LIKE 'ARRAY%' THEN '' "
            f"ELSE to_json({v}) END")


def format_epoch_dates(doc: str, fields: str, zone: str = "UTC") -> Column:
    """Rewrite the listed date fields of a document map (column names given)."""
    return F.expr(
        f"transform_values({doc}, (k, v) -> CASE WHEN array_contains({fields}, k) "
        f"THEN {epoch_date_sql('v', zone)} ELSE v END)")


def translate_codes(doc: str, codes: str) -> Column:
    """Replace coded values by labels; ``codes`` is map<field, array<map<code, label>>>.

    A code's label is in the map that its hash picks from the array.  Spark looks
    maps up entry by entry, so each holds few codes, however many the list has.
    The maps hold only usable labels (neither NULL nor empty), so a missing entry
    keeps the original value and its type.
    """
    maps, text = f"try_element_at({codes}, k)", code_text_sql("v")
    return F.expr(
        f"transform_values({doc}, (k, v) -> CASE "
        f"WHEN {maps} IS NULL OR is_variant_null(v) THEN v "
        f"ELSE coalesce(cast(try_element_at(get({maps}, cast(pmod(xxhash64({text}), size({maps})) AS int)), {text}) AS variant), v) "
        f"END)")
