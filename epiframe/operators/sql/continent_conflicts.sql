SELECT location, list_sort(list(DISTINCT continent)) AS continents, CAST(count(*) AS BIGINT) AS rows
FROM (SELECT * FROM clean_cases WHERE continent IS NOT NULL) c GROUP BY location HAVING count(DISTINCT continent) >= 2 ORDER BY location
