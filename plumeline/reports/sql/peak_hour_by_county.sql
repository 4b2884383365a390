WITH commonest AS (
    SELECT county, pollutant, hour_max, count(*) AS peaks
    FROM ${reports/pollutant_readings}
    GROUP BY county, pollutant, hour_max
    QUALIFY row_number() OVER (PARTITION BY county, pollutant ORDER BY peaks DESC, hour_max) = 1
)
SELECT
    county,
    max(hour_max) FILTER (pollutant = 'no2') AS no2_hour_max,
    max(peaks) FILTER (pollutant = 'no2') AS max_hour_count_no2,
    max(hour_max) FILTER (pollutant = 'o3') AS o3_hour_max,
    max(peaks) FILTER (pollutant = 'o3') AS max_hour_count_o3,
    max(hour_max) FILTER (pollutant = 'so2') AS so2_hour_max,
    max(peaks) FILTER (pollutant = 'so2') AS max_hour_count_so2,
    max(hour_max) FILTER (pollutant = 'co') AS co_hour_max,
    max(peaks) FILTER (pollutant = 'co') AS max_hour_count_co
FROM commonest
GROUP BY county
