"""Standard report jobs: read the clean table, overwrite the stored result and return it."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from plumeline.functions.columns import ascending
from plumeline.functions.numbers import round_for_ranking
from plumeline.reports import history
from plumeline.sources.datasets import read_clean
from plumeline.sources.stores import Store


@dataclass(frozen=True)
class Report:
    """A report definition: a transformation of the clean table and an optional output sort."""

    build: Callable[..., DataFrame]
    present: Callable[[DataFrame], DataFrame] = lambda rows: rows

    @property
    def name(self) -> str:
        return self.build.__name__

    def publish(
        self, spark: SparkSession, source: str, output: str | Store, **options: object
    ) -> DataFrame:
        """Build the report from the clean table at `source` and overwrite `output` with it.

        Stores do not preserve row order, so sorting is applied when the result is read back.
        """
        report_df = self.build(read_clean(spark, source), **options)
        return self.present(Store.at(output).replace(report_df))


def _sorted_by(*columns: str) -> Callable[[DataFrame], DataFrame]:
    return lambda rows: rows.orderBy(*ascending(columns))


def _worst_first(rows: DataFrame) -> DataFrame:
    *place_cols, aqi_col = rows.columns
    return rows.orderBy(
        round_for_ranking(aqi_col).desc_nulls_last(), *ascending(place_cols)
    )


SITES_PER_STATE = Report(history.sites_per_state, _sorted_by("state"))
GLOBAL_MEAN = Report(history.global_mean)
TOP_CITIES = Report(history.top_cities, _worst_first)
STATE_AVG_AQI = Report(history.state_avg_aqi, _sorted_by("state"))
WINTER_COMBINED_AQI = Report(history.winter_combined_aqi, _worst_first)
MONTHLY_PEAK_TREND = Report(history.monthly_peak_trend, _sorted_by("year", "month"))
PEAK_HOUR_BY_COUNTY = Report(history.peak_hour_by_county)
CITY_VOLATILITY_RANK = Report(history.city_volatility_rank)
STATE_TREND = Report(history.state_trend, _sorted_by("rank"))
SEASONAL_RANK = Report(history.seasonal_rank)

# Ordered by report number.
REPORTS = (
    SITES_PER_STATE,
    GLOBAL_MEAN,
    TOP_CITIES,
    STATE_AVG_AQI,
    WINTER_COMBINED_AQI,
    MONTHLY_PEAK_TREND,
    PEAK_HOUR_BY_COUNTY,
    CITY_VOLATILITY_RANK,
    STATE_TREND,
    SEASONAL_RANK,
)
