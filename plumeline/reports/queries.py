"""Report entry points that read from a data folder and write any output to the shared folder."""

from pyspark.sql import DataFrame, SparkSession

from plumeline.reports import (
    estimates,
    exceedances,
    history,
    patterns,
    places,
    publishing,
    smog,
)
from plumeline.scratch import new_scratch_path
from plumeline.sources.datasets import read_history, read_table, table_path


def sites_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct site numbers in each state."""
    return _publish(publishing.SITES_PER_STATE, spark, data_dir)


def global_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the overall NO2 mean, weighting site numbers equally."""
    return _publish(publishing.GLOBAL_MEAN, spark, data_dir)


def top_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five cities with the highest mean ozone AQI."""
    return _publish(publishing.TOP_CITIES, spark, data_dir)


def state_avg_aqi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pollutant's mean AQI per state."""
    return _publish(publishing.STATE_AVG_AQI, spark, data_dir)


def winter_combined_aqi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cities sorted by their mean combined AQI in winter."""
    return _publish(publishing.WINTER_COMBINED_AQI, spark, data_dir)


def monthly_peak_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pollutant's mean daily peak per month."""
    return _publish(publishing.MONTHLY_PEAK_TREND, spark, data_dir)


def peak_hour_by_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pollutant's most frequent peak hour per county."""
    return _publish(publishing.PEAK_HOUR_BY_COUNTY, spark, data_dir)


def city_volatility_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cities by AQI volatility over a rolling window of 30 readings."""
    return _publish(publishing.CITY_VOLATILITY_RANK, spark, data_dir)


def state_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank states by the linear trend of their NO2 AQI."""
    return _publish(publishing.STATE_TREND, spark, data_dir)


def seasonal_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank years within each season by their mean AQIs."""
    return _publish(publishing.SEASONAL_RANK, spark, data_dir)


def rolling_stddev(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings with each AQI's standard deviation over the city's last 30 readings."""
    return history.rolling_stddev(read_history(spark, data_dir))


def sites_per_state_full_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each state's distinct sites and the site numbers shared across its counties."""
    return places.sites_per_state_full_key(read_history(spark, data_dir))


def global_means_full_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pollutant's overall mean, both with sites weighted equally and pooled."""
    return places.global_means_full_key(read_history(spark, data_dir))


def top_cities_full_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five cities by mean AQI for each pollutant, keyed by state and city."""
    return places.top_cities_full_key(read_history(spark, data_dir))


def state_avg_aqi_full_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each state's mean AQIs after deduplicating by full site key and date."""
    return places.state_avg_aqi_full_key(read_history(spark, data_dir))


def winter_city_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cities, keyed by state and city, by combined AQI within each winter."""
    return places.winter_city_rank(read_history(spark, data_dir))


def place_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up yearly AQI metrics at country, state, county and city level."""
    return places.place_rollup(read_history(spark, data_dir))


def county_aqi_category_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count days per county and year, by AQI category and by dominant pollutant."""
    return places.county_aqi_category_days(read_history(spark, data_dir))


def peak_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly distribution of daily peaks per state, season and pollutant."""
    return patterns.peak_hour_profile(read_history(spark, data_dir))


def weekend_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare weekend and workday AQI per state and pollutant."""
    return patterns.weekend_effect(read_history(spark, data_dir))


def year_over_year_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each state's monthly AQIs with the same month of the previous year."""
    return patterns.year_over_year_change(read_history(spark, data_dir))


def pollutant_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise pollutant correlations per state."""
    return patterns.pollutant_correlations(read_history(spark, data_dir))


def site_slopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the linear AQI trend per site and pollutant."""
    return patterns.site_slopes(read_history(spark, data_dir))


def rolling_30_day_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's ozone AQI statistics over a rolling window of 30 calendar days."""
    return exceedances.rolling_30_day_stats(read_history(spark, data_dir))


def join_pollutant_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four per-county reports of unhealthy readings as one wide table."""
    return exceedances.unhealthy_readings_by_county(read_history(spark, data_dir))


def pollution_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each city's episodes of consecutive unhealthy days."""
    return exceedances.pollution_episodes(read_history(spark, data_dir))


def ozone_three_year_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's fourth-highest ozone peak per year and its three-year rolling mean."""
    return exceedances.ozone_three_year_peaks(read_history(spark, data_dir))


def seasonal_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find site-days whose AQI is a high outlier for that site and month of the year."""
    return exceedances.seasonal_anomalies(read_history(spark, data_dir))


def pollution_rose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each city's AQI by wind direction."""
    return patterns.pollution_rose(read_table(spark, data_dir, "observations"))


def smog_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster nearby cities with polluted air on the same day into regions."""
    return smog.smog_regions(read_table(spark, data_dir, "api_messages"))


def approx_site_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct monitored site-days per state and year, with rollup totals."""
    source_path = table_path(data_dir, "daily_history")
    return estimates.estimate_site_days(
        spark, source_path, new_scratch_path(spark, "site-day-sketches")
    )


def approx_aqi_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of each AQI per state and year."""
    return estimates.aqi_percentiles(read_history(spark, data_dir))


def approx_frequent_alert_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cities that account for at least one percent of all weather alerts."""
    return estimates.frequent_alert_cities(read_table(spark, data_dir, "observations"))


def _publish(
    report: publishing.Report, spark: SparkSession, data_dir: str
) -> DataFrame:
    source_path = table_path(data_dir, "daily_history")
    return report.publish(spark, source_path, new_scratch_path(spark, report.name))
