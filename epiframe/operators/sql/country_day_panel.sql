, c AS (SELECT * FROM clean_cases WHERE continent IS NOT NULL AND date IS NOT NULL),
v AS (SELECT * FROM clean_vaccinations WHERE date IS NOT NULL AND location IN (SELECT location FROM c)),
span AS (SELECT location, min(date) AS a, max(date) AS b FROM (SELECT location, date FROM c UNION ALL SELECT location, date FROM v) GROUP BY location),
days AS (SELECT location, CAST(unnest(generate_series(CAST(a AS TIMESTAMP), CAST(b AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS date FROM span)
SELECT last_value(c.continent IGNORE NULLS) OVER w AS continent, d.location, d.date, max(c.population) OVER w AS population,
    c.new_cases, c.new_deaths, v.new_vaccinations,
    max(c.total_cases) OVER w AS total_cases, max(c.total_deaths) OVER w AS total_deaths, max(v.total_vaccinations) OVER w AS total_vaccinations,
    c.date IS NOT NULL AS has_cases, v.date IS NOT NULL AS has_vaccinations
FROM days d LEFT JOIN c ON d.location IS NOT DISTINCT FROM c.location AND d.date = c.date
LEFT JOIN v ON d.location = v.location AND d.date = v.date
WINDOW w AS (PARTITION BY d.location ORDER BY d.date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
