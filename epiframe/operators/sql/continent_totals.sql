, per AS (SELECT continent, location, max(population) AS population, max(total_cases) AS total_cases, max(total_deaths) AS total_deaths, max(date) AS latest_reporting_date FROM clean_cases WHERE continent IS NOT NULL GROUP BY continent, location),
sums AS (SELECT continent, CAST(sum(population) AS BIGINT) AS p, CAST(sum(total_cases) AS BIGINT) AS c, CAST(sum(total_deaths) AS BIGINT) AS d FROM per GROUP BY continent)
SELECT continent, c AS total_cases, d AS total_deaths, CASE WHEN p <> 0 THEN CAST(CAST(sign(d) * sign(p) * ((200 * 1000000 * abs(CAST(d AS HUGEINT)) + abs(CAST(p AS HUGEINT))) // (2 * abs(CAST(p AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(12,2)) END AS deaths_per_million, CASE WHEN c <> 0 THEN CAST(CAST(sign(d) * sign(c) * ((200 * 100 * abs(CAST(d AS HUGEINT)) + abs(CAST(c AS HUGEINT))) // (2 * abs(CAST(c AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) END AS cfr_pct FROM sums ORDER BY total_deaths DESC NULLS LAST, continent
