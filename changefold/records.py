"""The change-record model shared by every operator.

A *record* is one message of a keyed log: ``topic, partition, offset,
timestamp, key, value``.  ``value`` is a JSON object (the whole row), or a
delete: SQL NULL or the four characters ``null``.  Anything else is invalid.

Archives of a log may hold the same position more than once; such copies are
identical, so operators either fold them away in an aggregate that ignores
repeats (``max_by``) or drop them by position before counting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RECORD_COLUMNS = ["topic", "partition", "offset", "timestamp", "key", "value"]
RECORDS_SCHEMA = ("topic string, partition int, offset bigint, timestamp timestamp, "
                  "key string, value string")
POSITION = ["topic", "partition", "offset"]

UPSERT, DELETE, INVALID = "upsert", "delete", "invalid"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a folder of tables."""
    return spark.read.parquet(table_path(tables_dir, name))


def spread_scan(scan: DataFrame) -> DataFrame:
    """Deal the records of a log just read to tasks of about equal, bounded size.

    Jobs parse every record and sort what they keep of it.  Spark's own splits
    may be as large as a row group, so a log stored in few large ones would be
    parsed by a handful of tasks, and each would sort all of its split.  A
    longer log makes more tasks, not larger ones.  Records are dealt by their
    position, which needs no sort and gives the same tasks when one is run
    again.  Filters and column pruning still reach the scan.
    """
    return scan.hint("rebalance", *POSITION)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet change log, enforcing the record schema on read."""
    return spread_scan(spark.read.schema(RECORDS_SCHEMA).parquet(path))


def distinct_positions(records: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset); repeated copies count once."""
    return records.dropDuplicates(POSITION)


def is_delete(value: Column | str = "value") -> Column:
    """True for a delete: NULL or exactly the text ``null``.  Nothing is parsed."""
    v = F.col(value) if isinstance(value, str) else value
    return v.isNull() | (v == F.lit("null"))


_JSON_BLANKS = " \t\n\r"


def _starts_object(v: Column) -> Column:
    return F.startswith(F.ltrim(v, F.lit(_JSON_BLANKS)), F.lit("{"))


def _ends_object(v: Column) -> Column:
    return F.endswith(F.rtrim(v, F.lit(_JSON_BLANKS)), F.lit("}"))


def _in_array(v: Column) -> Column:
    return F.try_parse_json(F.concat(F.lit("["), v, F.lit("]")))


def _single_value(v: Column, in_array: Column) -> Column:
    """The text is exactly one JSON value, given its strict parse inside ``[ ]``.

    Parsers stop after the first complete value and ignore what follows, so the
    text is parsed inside ``[ ]`` (strictly) and inside ``{"v": }`` (structure
    only).  After the value, only a comma could satisfy both, and a comma then
    needs an array element in one and a field name in the other; a second
    element shows in the array.
    """
    in_object = F.json_object_keys(F.concat(F.lit('{"v":'), v, F.lit("}")))
    return (in_array.isNotNull() & F.try_variant_get(in_array, "$[1]", "variant").isNull()
            & in_object.isNotNull())


def is_object(value: Column | str = "value") -> Column:
    """True when the text is exactly one JSON object with distinct field names."""
    v = F.col(value) if isinstance(value, str) else value
    return (F.coalesce(_starts_object(v) & _ends_object(v), F.lit(False))
            & F.coalesce(_single_value(v, _in_array(v)), F.lit(False)))


def kind(value: Column | str = "value") -> Column:
    """Classify a record value as ``upsert``, ``delete`` or ``invalid``."""
    v = F.col(value) if isinstance(value, str) else value
    return (F.when(is_delete(v), F.lit(DELETE))
            .when(is_object(v), F.lit(UPSERT))
            .otherwise(F.lit(INVALID)))


def invalid_reason(value: Column | str = "value") -> Column:
    """Why a value is neither a delete nor an object; NULL for good values.

    ``malformed``: not one JSON text (including trailing garbage);
    ``not_object``: JSON, but an array, number, string or literal;
    ``repeated_field``: an object in which a field name repeats, at any depth.
    """
    v = F.col(value) if isinstance(value, str) else value
    shaped = F.coalesce(_starts_object(v) & _ends_object(v), F.lit(False))
    single = F.coalesce(_single_value(v, _in_array(v)), F.lit(False))
    structure_only = F.coalesce(F.json_array_length(F.concat(F.lit("["), v, F.lit("]"))) == 1, F.lit(False)) \
        & F.json_object_keys(F.concat(F.lit('{"v":'), v, F.lit("}"))).isNotNull()
    return (F.when(is_delete(v), F.lit(None).cast("string"))
            .when(single & shaped, F.lit(None).cast("string"))
            .when(shaped & structure_only, F.lit("repeated_field"))
            .when(single | structure_only, F.lit("not_object"))
            .otherwise(F.lit("malformed")))


def evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add column ``name`` computed exactly once per row.

    The expression is produced by a generator over a one-element array, which
    the optimizer neither inlines into later projections nor duplicates into
    filters pushed below it: an expensive parse then runs once per row even
    when later steps both filter on it and project it.
    """
    return df.select("*", F.explode(F.array(expr)).alias(name))


def with_kind(records: DataFrame) -> DataFrame:
    """Add the ``kind`` column (upsert, delete, invalid)."""
    return evaluated_once(records, "kind", kind("value"))


def keyed(records: DataFrame) -> DataFrame:
    """Records whose key is not NULL (the key text is kept exactly)."""
    return records.filter(F.col("key").isNotNull())
