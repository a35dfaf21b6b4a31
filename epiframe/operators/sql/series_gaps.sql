, s AS (SELECT location, date, lag(date) OVER (PARTITION BY location ORDER BY date) AS prev FROM (SELECT * FROM clean_cases WHERE continent IS NOT NULL) c)
SELECT location, CAST(prev + 1 AS DATE) AS gap_start, CAST(date - 1 AS DATE) AS gap_end, CAST(date - prev - 1 AS INTEGER) AS missing_days
FROM s WHERE date - prev > 1 ORDER BY location, gap_start
