, per AS (SELECT continent, location, max(population) AS population, max(total_cases) AS total_cases, max(total_deaths) AS total_deaths, max(date) AS latest_reporting_date FROM clean_cases WHERE continent IS NOT NULL GROUP BY continent, location),
s AS (SELECT continent, CAST(sum(total_cases) AS BIGINT) AS sc, CAST(sum(total_deaths) AS BIGINT) AS sd FROM per GROUP BY continent),
e AS (SELECT location, max(total_cases) AS ec, max(total_deaths) AS ed FROM clean_cases WHERE continent IS NULL GROUP BY location)
SELECT s.continent, sc AS sum_country_cases, ec AS entity_cases, sc - ec AS cases_diff, sd AS sum_country_deaths, ed AS entity_deaths, sd - ed AS deaths_diff
FROM s LEFT JOIN e ON e.location = s.continent ORDER BY s.continent
