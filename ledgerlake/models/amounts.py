"""Invoice amount statistics, computed on a log scale to limit the influence of outliers.

Log amounts are scaled by 100 and summed as integers. Integer sums are independent of summation order,
so model scores are deterministic regardless of partitioning.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, log1p, rint, try_divide

LOG_SUM_COLUMNS = ("log_count", "log_sum", "log_square_sum")

_SCALE = 100


def log_amount() -> Column:
    """Return ``ln(1 + abs(amount_usd))``."""
    return log1p(F.abs(col("amount_usd").cast("double")))


def log_sum_aggregates() -> list[Column]:
    """Return count, sum and sum-of-squares aggregates named by ``LOG_SUM_COLUMNS``. They are additive across groups."""
    scaled = rint(log_amount() * _SCALE).cast("bigint")
    aggregates = count("*"), F.sum(scaled), F.sum(scaled * scaled)
    return [expr.alias(name) for name, expr in zip(LOG_SUM_COLUMNS, aggregates)]


def log_mean() -> Column:
    """Compute the mean of ``log_amount`` from ``LOG_SUM_COLUMNS``."""
    return try_divide("log_sum", "log_count") / _SCALE


def log_variance() -> Column:
    """Compute the variance of ``log_amount`` from ``LOG_SUM_COLUMNS``."""
    return F.abs(
        try_divide("log_square_sum", "log_count") / _SCALE**2 - log_mean() * log_mean()
    )
