"""Split a multi-month job into batches, so that its intermediate files never hold a long history all at once."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from tradegrid.operators.sums import aggregate_by_month

STEP_SETTING = "spark.tradegrid.stepLines"
STEP_LINES = 20_000_000


def batch_months(
    lines_df: DataFrame, months: Collection[str], most_months: int | None = None
) -> list[list[str]]:
    """Group ``months``, oldest first, into batches of at most ``spark.tradegrid.stepLines`` rows of ``lines_df``.

    A month is never split, so one that exceeds the row limit gets its own batch.
    """
    if len(months) < 2 or most_months == 1:
        return [[month] for month in sorted(months)]
    max_rows = int(lines_df.sparkSession.conf.get(STEP_SETTING, str(STEP_LINES)))
    row_counts = dict(aggregate_by_month(lines_df, [], count("*")).collect())
    batches = []
    for month in sorted(months):
        has_capacity = batches and len(batches[-1]) != most_months
        if (
            has_capacity
            and sum(row_counts.get(m, 0) for m in (*batches[-1], month)) <= max_rows
        ):
            batches[-1].append(month)
        else:
            batches.append([month])
    return batches
