, per AS (SELECT location, max(population) AS population, max(total_cases) AS total_cases, max(total_deaths) AS total_deaths FROM clean_cases WHERE continent IS NOT NULL GROUP BY location),
sums AS (SELECT CAST(sum(total_cases) AS BIGINT) AS c, CAST(sum(total_deaths) AS BIGINT) AS d FROM per)
SELECT c AS global_total_cases, d AS global_total_deaths, CASE WHEN c <> 0 THEN CAST(CAST(sign(d) * sign(c) * ((200 * 100 * abs(CAST(d AS HUGEINT)) + abs(CAST(c AS HUGEINT))) // (2 * abs(CAST(c AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) END AS global_cfr_pct FROM sums
