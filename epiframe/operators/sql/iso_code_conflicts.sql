, per AS (SELECT location, iso_code, count(*) AS n FROM case_reports WHERE location IS NOT NULL AND iso_code IS NOT NULL GROUP BY location, iso_code)
SELECT location, list_sort(list(iso_code)) AS codes, CAST(sum(n) AS BIGINT) AS rows FROM per GROUP BY location HAVING count(*) >= 2 ORDER BY location
