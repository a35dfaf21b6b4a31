SELECT location, min(population) AS min_population, max(population) AS max_population, CAST(count(DISTINCT population) AS BIGINT) AS distinct_values
FROM (SELECT * FROM clean_cases WHERE continent IS NOT NULL) c WHERE population IS NOT NULL GROUP BY location HAVING count(DISTINCT population) >= 2 ORDER BY location
