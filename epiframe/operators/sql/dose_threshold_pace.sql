, j AS (SELECT c.continent, c.location, c.date, c.population, v.new_vaccinations
    FROM clean_cases c JOIN clean_vaccinations v ON c.location = v.location AND c.date = v.date WHERE c.continent IS NOT NULL),
r AS (SELECT *, CAST(sum(coalesce(new_vaccinations, 0)) OVER (PARTITION BY location ORDER BY date) AS BIGINT) AS rolling_doses FROM j),
rr AS (SELECT *, CASE WHEN population <> 0 THEN CAST(CAST(sign(rolling_doses) * sign(population) * ((200 * 100 * abs(CAST(rolling_doses AS HUGEINT)) + abs(CAST(population AS HUGEINT))) // (2 * abs(CAST(population AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) END AS doses_per_100 FROM r)
, p AS (SELECT location, min(CASE WHEN rolling_doses > 0 THEN date END) AS start_date,
    min(CASE WHEN doses_per_100 >= 50 THEN date END) AS f50, min(CASE WHEN doses_per_100 >= 100 THEN date END) AS f100 FROM rr GROUP BY location)
SELECT location, start_date, f50 AS first_date_50_doses_per_100, CAST(f50 - start_date AS INTEGER) AS days_to_50,
    f100 AS first_date_100_doses_per_100, CAST(f100 - start_date AS INTEGER) AS days_to_100 FROM p ORDER BY location
