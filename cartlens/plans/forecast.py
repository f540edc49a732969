"""Expected sales of every category, from the daily sales of the weeks before."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WEEKS = 4


def _mean(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, n: total + n) / F.size(values)


def _expected(series: Column, weeks: int, by_weekday: bool) -> Column:
    """Expected sales of the seven days after a series (latest day first), from its last ``weeks`` weeks.

    Either each weekday has its own mean, or all days share one.
    """
    if not by_weekday:
        return F.array_repeat(_mean(F.slice(series, 1, 7 * weeks)), 7)
    return F.transform(F.sequence(F.lit(6), F.lit(0)), lambda ago: _mean(
        F.transform(F.sequence(F.lit(0), F.lit(weeks - 1)), lambda week: F.get(series, ago + 7 * week))))


def _fitted(series: Column) -> Column:
    """Expected sales of the next seven days by the rule that would have served best in the last seven."""
    last, before = F.reverse(F.slice(series, 1, 7)), F.slice(series, 8, 7 * WEEKS)
    tried = []
    for weeks in range(1, WEEKS + 1):
        for by_weekday in (False, True):
            error = _mean(F.zip_with(last, _expected(before, weeks, by_weekday), lambda sold, expected: F.abs(sold - expected)))
            tried.append(F.struct(error.alias("error"), _expected(series, weeks, by_weekday).alias("days")))
    return F.array_min(F.array(*tried))["days"]


def category_forecast(purchases: DataFrame) -> DataFrame:
    """``product_category, purchase_date, sold, forecast`` for the latest seven dates and the seven after them.

    Every category is fitted on its own: of the means over one to four weeks, with or without weekdays
    apart, it takes the one that came nearest in the last week it may know.  The latest seven dates are
    forecast from earlier ones only, so they show how well the rule does.  Rows without a date are left out; a category
    without earlier sales is expected to sell nothing.  An empty table gives no rows.
    """
    dated = purchases.select("product_category", F.to_date("purchase_date").alias("day")).where("day is not null")
    latest = F.lit(dated.agg(F.max("day")).first()[0]).cast("date")
    span = 7 * (WEEKS + 2)
    # Categories keep one row however long they have been sold: the days that count are a fixed number.
    daily = (dated.groupBy("product_category", F.date_diff(latest, "day").alias("ago")).agg(F.count(F.lit(1)).alias("sold"))
             .groupBy("product_category")
             .agg(F.map_from_entries(F.collect_list(F.when(F.col("ago") < span, F.struct("ago", "sold")))).alias("known")))
    filled = F.transform(F.sequence(F.lit(0), F.lit(span - 1)), lambda ago: F.coalesce(F.try_element_at("known", ago), F.lit(0)))
    series = daily.select("product_category", F.explode(F.array(filled)).alias("series"))
    # Once from what was known a week ago, once from everything.
    weeks = [F.struct(F.lit(first).alias("first"), _fitted(F.slice("series", start, span - 7)).alias("days"))
             for first, start in ((-6, 8), (1, 1))]
    fitted = series.select("product_category", "series", F.explode(F.array(*weeks)).alias("week"))
    days = fitted.select("product_category", "series", "week.first", F.posexplode("week.days").alias("ahead", "forecast"))
    offset = F.col("first") + F.col("ahead")
    return days.select("product_category", F.date_add(latest, offset).alias("purchase_date"),
                       F.when(offset <= 0, F.get("series", -offset)).alias("sold"), "forecast")
