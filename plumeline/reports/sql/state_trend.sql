WITH slopes AS (
    SELECT
        state,
        CASE WHEN count(DISTINCT date_local) > 1
            THEN regr_slope(no2_aqi, date_local - DATE '2010-01-01') END AS no2_slope
    FROM daily_history
    WHERE state IS NOT NULL AND date_local IS NOT NULL AND isfinite(no2_aqi)
    GROUP BY state
    HAVING count(*) >= 2
)
SELECT *, row_number() OVER (ORDER BY no2_slope DESC, state)::INT AS rank FROM slopes ORDER BY rank
