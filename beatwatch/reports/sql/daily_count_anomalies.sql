WITH daily AS (
    SELECT district, date_ts::DATE AS crime_date, count(*) AS crime_count
    FROM {{ kept }} GROUP BY ALL
),
looking_back AS (
    SELECT *, crime_date - unnest(range(1, 29))::INT AS earlier
    FROM daily
    WHERE district IS NOT NULL AND crime_date >= (SELECT min(crime_date) + 28 FROM daily)
),
baselines AS (
    SELECT d.district, d.crime_date, d.crime_count, coalesce(b.crime_count, 0) AS n
    FROM looking_back d LEFT JOIN daily b ON b.district = d.district AND b.crime_date = d.earlier
)
SELECT district, crime_date, crime_count,
       avg(n) AS baseline_mean,
       greatest(stddev_pop(n), 1) AS baseline_spread,
       sum(crime_count - n) * abs(sum(crime_count - n))
           > 9 * greatest(28 * sum(n * n) - sum(n) * sum(n), 28 * 28) AS is_anomaly
FROM baselines
GROUP BY district, crime_date, crime_count
