"""Quality counters: coverage, value counts and the audit summary.

Each returns a DataFrame; nothing is collected.  Global counters use an
aggregate without grouping keys, so they give exactly one row (zeros) on
empty input, and aggregate partially on every map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightbook.operators.reconcile import SystemNames, code_of_message


def coverage(df: DataFrame, col: str, by: Sequence[str] = (), rows_name: str = "rows", found_name: str = "found") -> DataFrame:
    """Row count and count of rows where ``col`` is not NULL."""
    aggs = [F.count(F.lit(1)).alias(rows_name), F.count(F.col(col)).alias(found_name)]
    return df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)


def pattern_coverage(col: Column) -> Column:
    """Aggregate: rows whose boolean test is true (NULL counts as false)."""
    return F.count_if(F.coalesce(col, F.lit(False)))


def value_counts(df: DataFrame, col: str | Sequence[str], by: Sequence[str] = (), count_name: str = "count") -> DataFrame:
    """Frequency of each value, largest first."""
    cols = [col] if isinstance(col, str) else list(col)
    return df.groupBy(*by, *cols).agg(F.count(F.lit(1)).alias(count_name)).orderBy(F.desc(count_name))


def audit_summary(df: DataFrame, by: Sequence[str] = (), names: SystemNames = SystemNames()) -> DataFrame:
    """Outcome counters of an audited report.

    report_rows, trips_found and five outcome counters; every mismatch message
    shares one counter and 'not checked' counts in none.  With a tracker the
    five counters sum to report_rows.
    """
    code = code_of_message(F.col("plate_check"), names)
    aggs = [
        F.count(F.lit(1)).alias("report_rows"),
        F.count(F.col("trip_id")).alias("trips_found"),
        F.count_if(code == "ok").alias("plates_ok"),
        F.count_if(code == "trip_not_found").alias("trip_not_in_tracker"),
        F.count_if(code == "no_trip").alias("trip_not_in_note"),
        F.count_if(code == "no_plate").alias("plate_missing"),
        F.count_if(code == "mismatch").alias("plate_mismatch"),
    ]
    return df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)
