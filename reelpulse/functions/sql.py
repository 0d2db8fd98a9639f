"""SQL surface: functions callable from ``spark.sql``."""

from __future__ import annotations

from pyspark.sql import SparkSession

# The body mirrors functions.scalars.distinct_concat; as a SQL function it is
# inlined by the analyzer, so calls from SQL run as native expressions too.
DISTINCT_CONCAT_BODY = """
CASE WHEN a IS NULL OR a = '' OR b IS NULL OR b = '' THEN CAST(NULL AS STRING)
ELSE nullif(array_join(array_sort(array_distinct(
       filter(concat(split(a, ',', -1), split(b, ',', -1)), x -> x <> ''))), ','), '')
END
"""


def register_sql_functions(spark: SparkSession) -> None:
    """Register ``distinct_concat(a, b)`` as a temporary SQL function."""
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION distinct_concat(a STRING, b STRING) "
        "RETURNS STRING RETURN " + DISTINCT_CONCAT_BODY
    )
