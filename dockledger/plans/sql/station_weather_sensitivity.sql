-- uses: hourly_readings
WITH steps AS (
    SELECT a.station_id, temperature_c AS x, precipitation_mm AS z,
           abs(b.bikes_available::BIGINT - a.bikes_available) AS y
    FROM hourly_readings AS a
    JOIN hourly_readings AS b
      ON b.station_id = a.station_id AND b.clock_hour = a.clock_hour + INTERVAL 1 HOUR
    JOIN fact_weather AS w ON w.run_id = b.run_id
    WHERE a.in_service AND b.in_service AND isfinite(x) AND isfinite(z)
), apart AS (
    -- A coefficient is the slope on the part of its measure that the other does not explain.
    SELECT *, x - z * coalesce(nullif(regr_slope(x, z) OVER own, 'NaN'), 0) AS x_alone,
              z - x * coalesce(nullif(regr_slope(z, x) OVER own, 'NaN'), 0) AS z_alone
    FROM steps WINDOW own AS (PARTITION BY station_id)
), fits AS (
    SELECT station_id, count(*) AS examples, avg(y) AS mean_turnover,
           min(x) < max(x) AND min(z) < max(z) AND corr(x, z) ** 2 <= 0.99 AS defined,
           if(defined, regr_slope(y, x_alone), NULL) AS by_x,
           if(defined, regr_slope(y, z_alone), NULL) AS by_z,
           avg(y) - by_x * avg(x) - by_z * avg(z) AS base
    FROM apart GROUP BY station_id HAVING examples >= 24
)
SELECT station_id, examples, mean_turnover, if(abs(base) < 1e-9, 0, base) AS intercept,
       if(abs(by_x) < 1e-9, 0, by_x) AS per_degree, if(abs(by_z) < 1e-9, 0, by_z) AS per_mm
FROM fits
