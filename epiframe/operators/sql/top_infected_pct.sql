, per AS (SELECT location, max(population) AS population, max(total_cases) AS total_cases, max(total_deaths) AS total_deaths FROM clean_cases WHERE continent IS NOT NULL GROUP BY location),
ranked AS (SELECT location, population, total_cases, CASE WHEN population <> 0 THEN CAST(CAST(sign(total_cases) * sign(population) * ((200 * 100 * abs(CAST(total_cases AS HUGEINT)) + abs(CAST(population AS HUGEINT))) // (2 * abs(CAST(population AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) END AS infected_pct FROM per WHERE population >= (SELECT min_population FROM run_params))
SELECT * FROM ranked ORDER BY infected_pct DESC NULLS LAST, location LIMIT 15
