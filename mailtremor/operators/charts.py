"""Build the data for the trend charts from trend rows, usually those of a single year."""

from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit, row_number

from mailtremor.functions.dates import month_start
from mailtremor.operators.ranking import get_top_n

CHART_ROWS = 20


def get_most_frequent_trends(trends: DataFrame, n: int = CHART_ROWS) -> DataFrame:
    """Return the top `n` rows by `freq`, along with `prev_freq`. A token may appear more than once."""
    counts = trends.select("month", "token", "freq", "prev_freq")
    return get_top_n(counts, n, [desc("freq"), "month", "token"]).select(
        "rank", *counts.columns
    )


def sum_trends_by_month(trends: DataFrame) -> DataFrame:
    """Sum `freq` over each month's trend rows."""
    totals = trends.groupBy("month").agg(F.sum("freq").alias("freq"))
    return totals.select("month", month_start("month").alias("month_start"), "freq")


def get_top_token_series(trends: DataFrame, n: int = CHART_ROWS) -> DataFrame:
    """Return all trend rows for the tokens selected by `get_most_frequent_trends`."""
    top_token_trends = trends.join(
        get_most_frequent_trends(trends, n), "token", "left_semi"
    )
    return top_token_trends.select(
        "token", "month", month_start("month").alias("month_start"), "freq"
    )


def build_chart_data(trends: DataFrame, n: int = CHART_ROWS) -> DataFrame:
    """Union the data points of one year's four trend charts, labeled with `chart` and `position` within it."""
    top_trends = get_most_frequent_trends(trends, n)
    charts = {
        "comparison": top_trends,
        "frequency": top_trends.drop("prev_freq"),
        "month_totals": sum_trends_by_month(trends),
        "series": get_top_token_series(trends, n),
    }
    labeled_charts = (
        points.withColumn("chart", lit(name)) for name, points in charts.items()
    )
    position = row_number().over(
        Window.partitionBy("chart").orderBy("rank", "token", "month")
    )
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), labeled_charts
    ).select("chart", position.alias("position"), "month", "token", "freq", "prev_freq")
