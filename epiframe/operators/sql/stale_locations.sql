, per AS (SELECT location, max(date) AS latest_reporting_date FROM (SELECT * FROM clean_cases WHERE continent IS NOT NULL) c GROUP BY location)
SELECT location, latest_reporting_date, CAST((SELECT max(date) FROM clean_cases) - latest_reporting_date AS INTEGER) AS days_behind
FROM per WHERE (SELECT max(date) FROM clean_cases) - latest_reporting_date >= 28 ORDER BY days_behind DESC, location
