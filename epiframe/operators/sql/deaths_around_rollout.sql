, j AS (SELECT c.location, c.date, c.population, v.new_vaccinations FROM clean_cases c JOIN clean_vaccinations v
    ON c.location = v.location AND c.date = v.date WHERE c.continent IS NOT NULL),
r AS (SELECT *, CAST(sum(coalesce(new_vaccinations, 0)) OVER (PARTITION BY location ORDER BY date) AS BIGINT) AS rolling_doses FROM j),
f AS (SELECT location, min(date) AS first_date FROM r WHERE CASE WHEN population <> 0 THEN CAST(CAST(sign(rolling_doses) * sign(population) * ((200 * 100 * abs(CAST(rolling_doses AS HUGEINT)) + abs(CAST(population AS HUGEINT))) // (2 * abs(CAST(population AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) END >= 50 GROUP BY location)
SELECT CAST(floor(date_diff('day', first_date, date) / 7.0) AS INTEGER) AS week, count(DISTINCT c.location) AS countries,
    1000000 * sum(new_cases_smoothed) / sum(CAST(population AS DOUBLE)) AS cases_per_million,
    1000000 * sum(new_deaths_smoothed) / sum(CAST(population AS DOUBLE)) AS deaths_per_million
FROM clean_cases c JOIN f ON c.location = f.location WHERE continent IS NOT NULL AND population > 0 GROUP BY 1 ORDER BY 1
