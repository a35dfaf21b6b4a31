, per AS (SELECT location, max(population) AS population, max(total_cases) AS total_cases, max(total_deaths) AS total_deaths FROM clean_cases WHERE continent IS NOT NULL GROUP BY location)
SELECT location, total_deaths, total_cases FROM per ORDER BY total_deaths DESC NULLS LAST, location LIMIT 15
