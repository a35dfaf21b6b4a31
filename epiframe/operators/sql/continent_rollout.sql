, j AS (SELECT c.continent, c.location, c.date, c.population, v.new_vaccinations, c.new_cases_smoothed, c.new_deaths_smoothed
    FROM clean_cases c JOIN clean_vaccinations v ON c.location = v.location AND c.date = v.date WHERE c.continent IS NOT NULL),
r AS (SELECT *, CAST(sum(coalesce(new_vaccinations, 0)) OVER (PARTITION BY location ORDER BY date) AS BIGINT) AS rolling_doses FROM j),
rr AS (SELECT *, CASE WHEN population <> 0 THEN CAST(CAST(sign(rolling_doses) * sign(population) * ((200 * 100 * abs(CAST(rolling_doses AS HUGEINT)) + abs(CAST(population AS HUGEINT))) // (2 * abs(CAST(population AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) END AS doses_per_100 FROM r)
, d AS (SELECT continent, date, CAST(sum(coalesce(new_vaccinations, 0)) AS BIGINT) AS new_vaccinations FROM j GROUP BY continent, date),
dr AS (SELECT *, CAST(sum(new_vaccinations) OVER (PARTITION BY continent ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS rolling_doses FROM d),
pp AS (SELECT continent, location, max(population) AS p FROM clean_cases WHERE continent IS NOT NULL GROUP BY continent, location),
cp AS (SELECT continent, CAST(sum(p) AS BIGINT) AS population FROM pp GROUP BY continent)
SELECT dr.continent, date, new_vaccinations, rolling_doses, population, CASE WHEN population <> 0 THEN CAST(CAST(sign(rolling_doses) * sign(population) * ((200 * 100 * abs(CAST(rolling_doses AS HUGEINT)) + abs(CAST(population AS HUGEINT))) // (2 * abs(CAST(population AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) END AS doses_per_100
FROM dr LEFT JOIN cp ON cp.continent = dr.continent ORDER BY dr.continent, date
