, w AS (SELECT location, CAST(isodow(date) AS INTEGER) AS weekday, CAST(sum(new_cases) AS BIGINT) AS new_cases FROM (SELECT * FROM clean_cases WHERE continent IS NOT NULL) c GROUP BY location, weekday)
SELECT location, weekday, new_cases, CAST(new_cases AS DOUBLE) / CAST(nullif(sum(new_cases) OVER (PARTITION BY location), 0) AS DOUBLE) AS share FROM w ORDER BY location, weekday
