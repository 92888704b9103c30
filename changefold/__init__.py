"""changefold: keyed change logs folded into current tables, on Spark.

The package compacts JSON change records into current rows, joins main tables
to their extension tables (carrying deletes through), converts epoch dates and
coded values into readable text, exports search documents, and reports on the
health of the log.  Every operator is a plain DataFrame-to-DataFrame function,
so the same code serves batch jobs and Structured Streaming micro-batches.
"""

from changefold.records import RECORD_COLUMNS, RECORDS_SCHEMA

__all__ = ["RECORD_COLUMNS", "RECORDS_SCHEMA"]
