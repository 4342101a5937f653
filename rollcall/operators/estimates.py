"""Directory-wide statistics from sketches and histograms that support map-side aggregation."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollcall.functions.text import strip_and_lowercase
from rollcall.functions.times import days_since
from rollcall.operators.relational import drop_nulls
from rollcall.operators.summaries import NONE_LABEL

PERCENTILES = (50, 90, 99)


def estimate_group_sizes(login_groups: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate the number of distinct logins in each group with a HyperLogLog sketch.

    The default precision has a standard error of 0.8%. Sketches of small groups stay compact and
    are nearly exact.
    """
    sketches = login_groups.groupBy("group_name").agg(
        F.hll_sketch_agg(F.xxhash64("login"), precision).alias("sketch")
    )
    # A merged sketch is estimated from its registers alone, so the result is independent of row order.
    merged_sketch = F.hll_union("sketch", "sketch")
    return sketches.select(
        "group_name", F.hll_sketch_estimate(merged_sketch).alias("holders")
    )


def compute_credential_age_percentiles(accounts: DataFrame, as_of: date) -> DataFrame:
    """Compute logon and password age percentiles of enabled accounts per job title.

    Ages are whole days, so the date range bounds the histogram size and percentiles are exact.
    """
    ages = accounts.filter("enabled").select(
        F.coalesce(strip_and_lowercase("title"), F.lit(NONE_LABEL)).alias("title"),
        days_since("last_logon", as_of).alias("logon"),
        days_since("password_last_set", as_of).alias("password"),
    )
    histogram = (
        drop_nulls(ages.unpivot("title", None, "measure", "age"), "age")
        .groupBy("title", "measure", "age")
        .count()
    )
    window = Window.partitionBy("title", "measure")
    cumulative = histogram.withColumns(
        {
            "accounts": F.sum("count").over(window),
            "so_far": F.sum("count").over(window.orderBy("age")),
        }
    )
    percentiles = [
        F.expr(
            f"min(age) FILTER (WHERE 100 * so_far >= {percent} * accounts) AS p{percent}"
        )
        for percent in PERCENTILES
    ]
    return cumulative.groupBy("title", "measure", "accounts").agg(*percentiles)
