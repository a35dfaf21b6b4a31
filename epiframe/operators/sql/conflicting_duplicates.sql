, versions AS (SELECT location, date, population, total_cases, total_deaths, new_cases, new_deaths, new_cases_smoothed, new_deaths_smoothed, total_cases_per_million, new_cases_per_million, total_deaths_per_million, new_deaths_per_million, new_cases_smoothed_per_million, new_deaths_smoothed_per_million, reproduction_rate, count(*) AS n FROM cases_typed GROUP BY ALL)
SELECT location, date, CAST(sum(n) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS versions FROM versions GROUP BY location, date HAVING count(*) >= 2 ORDER BY location, date
