, per AS (SELECT continent, location, max(population) AS population, max(total_cases) AS total_cases, max(total_deaths) AS total_deaths, max(date) AS latest_reporting_date FROM clean_cases WHERE continent IS NOT NULL GROUP BY continent, location),
card AS (SELECT continent, location, population, total_deaths, CASE WHEN population <> 0 THEN CAST(CAST(sign(total_deaths) * sign(population) * ((200 * 1000000 * abs(CAST(total_deaths AS HUGEINT)) + abs(CAST(population AS HUGEINT))) // (2 * abs(CAST(population AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(12,2)) END AS deaths_per_million FROM per WHERE population >= (SELECT min_population FROM run_params)),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY continent ORDER BY deaths_per_million DESC NULLS LAST, location) AS INTEGER) AS rank_in_continent FROM card)
SELECT * FROM ranked WHERE rank_in_continent <= 5 ORDER BY continent, rank_in_continent
