, s AS (SELECT location, date, new_cases_smoothed AS published,
        avg(CAST(new_cases AS DOUBLE)) OVER (PARTITION BY location ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS recomputed FROM (SELECT * FROM clean_cases WHERE continent IS NOT NULL) c)
SELECT * FROM s WHERE published IS NOT NULL AND recomputed IS NOT NULL AND abs(published - recomputed) > 0.01
