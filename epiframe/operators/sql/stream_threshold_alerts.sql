, j AS (SELECT c.continent, c.location, c.date, c.population, v.new_vaccinations, c.new_cases_smoothed, c.new_deaths_smoothed
    FROM clean_cases c JOIN clean_vaccinations v ON c.location = v.location AND c.date = v.date WHERE c.continent IS NOT NULL),
r AS (SELECT *, CAST(sum(coalesce(new_vaccinations, 0)) OVER (PARTITION BY location ORDER BY date) AS BIGINT) AS rolling_doses FROM j),
rr AS (SELECT *, CASE WHEN population <> 0 THEN CAST(CAST(sign(rolling_doses) * sign(population) * ((200 * 100 * abs(CAST(rolling_doses AS HUGEINT)) + abs(CAST(population AS HUGEINT))) // (2 * abs(CAST(population AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) END AS doses_per_100 FROM r)
SELECT location, CAST(t AS INTEGER) AS threshold, min(date) AS first_date
FROM rr, (VALUES (50), (100)) AS th(t) WHERE doses_per_100 >= t GROUP BY location, t ORDER BY location, threshold
