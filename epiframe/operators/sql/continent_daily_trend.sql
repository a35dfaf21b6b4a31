, daily AS (SELECT continent, date, CAST(sum(coalesce(new_cases, 0)) AS BIGINT) AS new_cases, CAST(sum(coalesce(new_deaths, 0)) AS BIGINT) AS new_deaths FROM (SELECT * FROM clean_cases WHERE continent IS NOT NULL) c GROUP BY continent, date)
SELECT continent, date, new_cases, new_deaths,
    avg(CAST(new_cases AS DOUBLE)) OVER (PARTITION BY continent ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS new_cases_7d_avg,
    avg(CAST(new_deaths AS DOUBLE)) OVER (PARTITION BY continent ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS new_deaths_7d_avg
FROM daily ORDER BY continent, date
