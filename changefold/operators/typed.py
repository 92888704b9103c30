"""Documents as rows of a table with typed columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changefold.functions import documents as D
from changefold.records import evaluated_once

#: Columns of the merged part documents and their types.
PART_COLUMNS = {
    "part_no": "string", "name": "string", "status": "string", "unit": "string", "weight": "double",
    "created_at": "date", "valid_from": "date", "owner": "string", "grade": "string", "note": "string",
    "checked_at": "date", "remark": "string",
}


def _typed(doc: Column, field: str, kind: str) -> Column:
    if kind == "double":
        return D.number(doc, field)
    text = D.string(doc, field)
    if kind == "date":
        return F.when(text.rlike(r"\A\d{4}-\d{2}-\d{2}\z"), text.try_cast("date"))
    if kind == "string":
        return text
    raise ValueError(f"no column type {kind!r}")


def typed_rows(docs: DataFrame, columns: dict[str, str]) -> DataFrame:
    """``key, doc`` rows with a column for each named top-level field, and ``bad_fields``.

    Types are ``string`` (JSON strings), ``double`` (JSON numbers) and ``date``
    (strings that are a day, yyyy-MM-dd).  Absent fields and JSON null give
    NULL.  Any other value gives NULL too, and ``bad_fields`` names its field.
    """
    rows = evaluated_once(docs, "fields", D.as_map(F.col("doc")))
    rows = evaluated_once(rows, "typed", F.struct(*[_typed(F.col("fields"), f, t).alias(f) for f, t in columns.items()]))
    value = lambda f: F.try_element_at("fields", F.lit(f))
    given = lambda f: value(f).isNotNull() & ~F.is_variant_null(value(f))
    bad = F.array_compact(F.array(*[F.when(given(f) & F.col("typed")[f].isNull(), F.lit(f)) for f in sorted(columns)]))
    return rows.select("key", "typed.*", bad.alias("bad_fields"))
