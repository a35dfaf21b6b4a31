SELECT location, date, new_cases, new_deaths,
    avg(CAST(coalesce(new_cases, 0) AS DOUBLE)) OVER (PARTITION BY location ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS new_cases_7d_avg,
    avg(CAST(coalesce(new_deaths, 0) AS DOUBLE)) OVER (PARTITION BY location ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS new_deaths_7d_avg
FROM (SELECT * FROM clean_cases WHERE continent IS NOT NULL) c
