, j AS (SELECT c.continent, c.location, c.date, max(c.population) OVER (PARTITION BY c.location) AS population, v.new_vaccinations
    FROM clean_cases c JOIN clean_vaccinations v ON c.location = v.location AND c.date = v.date WHERE c.continent IS NOT NULL),
r AS (SELECT *, CAST(sum(coalesce(new_vaccinations, 0)) OVER (PARTITION BY location ORDER BY date) AS BIGINT) AS rolling_doses FROM j),
rr AS (SELECT *, CASE WHEN population <> 0 THEN CAST(CAST(sign(rolling_doses) * sign(population) * ((200 * 100 * abs(CAST(rolling_doses AS HUGEINT)) + abs(CAST(population AS HUGEINT))) // (2 * abs(CAST(population AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) END AS doses_per_100 FROM r)
, last AS (SELECT *, row_number() OVER (PARTITION BY location ORDER BY date DESC) AS rk FROM rr)
SELECT location, continent, date AS last_date, population, rolling_doses, doses_per_100 FROM last
WHERE rk = 1 AND population >= (SELECT min_population FROM run_params) ORDER BY doses_per_100 DESC NULLS LAST, location LIMIT 15
