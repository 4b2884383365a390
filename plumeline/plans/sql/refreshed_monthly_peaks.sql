SELECT
    year(date_local)::INT AS year,
    month(date_local)::INT AS month,
    avg(no2_day_max) AS no2_day_max,
    avg(o3_day_max) AS o3_day_max,
    avg(so2_day_max) AS so2_day_max,
    avg(co_day_max) AS co_day_max,
    bool_or(change <> 'kept') AS refreshed
FROM ${cleaning/merged_history}
GROUP BY ALL
