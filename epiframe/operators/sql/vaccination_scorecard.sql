, p AS (SELECT location, max(population) AS population FROM clean_cases WHERE continent IS NOT NULL GROUP BY location),
g AS (SELECT location, max(total_vaccinations) AS total_vaccinations, max(people_vaccinated) AS people_vaccinated,
    max(people_fully_vaccinated) AS people_fully_vaccinated, max(total_boosters) AS total_boosters FROM clean_vaccinations GROUP BY location)
SELECT p.location, population, total_vaccinations, people_vaccinated, people_fully_vaccinated, total_boosters,
    CASE WHEN population <> 0 THEN CAST(CAST(sign(people_vaccinated) * sign(population) * ((200 * 100 * abs(CAST(people_vaccinated AS HUGEINT)) + abs(CAST(population AS HUGEINT))) // (2 * abs(CAST(population AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) END AS vaccinated_pct,
    CASE WHEN population <> 0 THEN CAST(CAST(sign(people_fully_vaccinated) * sign(population) * ((200 * 100 * abs(CAST(people_fully_vaccinated AS HUGEINT)) + abs(CAST(population AS HUGEINT))) // (2 * abs(CAST(population AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) END AS fully_vaccinated_pct,
    CASE WHEN population <> 0 THEN CAST(CAST(sign(total_boosters) * sign(population) * ((200 * 100 * abs(CAST(total_boosters AS HUGEINT)) + abs(CAST(population AS HUGEINT))) // (2 * abs(CAST(population AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) END AS boosters_per_100
FROM p LEFT JOIN g ON p.location = g.location ORDER BY p.location
