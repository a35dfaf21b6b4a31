, per AS (SELECT continent, location, max(population) AS population, max(total_cases) AS total_cases, max(total_deaths) AS total_deaths, max(date) AS latest_reporting_date FROM clean_cases WHERE continent IS NOT NULL GROUP BY continent, location)
SELECT continent, location, population, total_cases, total_deaths, latest_reporting_date,
    CASE WHEN population <> 0 THEN CAST(CAST(sign(total_cases) * sign(population) * ((200 * 100 * abs(CAST(total_cases AS HUGEINT)) + abs(CAST(population AS HUGEINT))) // (2 * abs(CAST(population AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) END AS infected_pct,
    CASE WHEN total_cases <> 0 THEN CAST(CAST(sign(total_deaths) * sign(total_cases) * ((200 * 100 * abs(CAST(total_deaths AS HUGEINT)) + abs(CAST(total_cases AS HUGEINT))) // (2 * abs(CAST(total_cases AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) END AS cfr_pct,
    CASE WHEN population <> 0 THEN CAST(CAST(sign(total_deaths) * sign(population) * ((200 * 1000000 * abs(CAST(total_deaths AS HUGEINT)) + abs(CAST(population AS HUGEINT))) // (2 * abs(CAST(population AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(12,2)) END AS deaths_per_million
FROM per ORDER BY total_deaths DESC NULLS LAST, location, continent
