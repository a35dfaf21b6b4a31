SELECT location, CAST(date_trunc('month', date) AS DATE) AS month, CAST(count(*) AS BIGINT) AS days, CAST(sum(new_cases) AS BIGINT) AS new_cases,
    CAST(sum(new_deaths) AS BIGINT) AS new_deaths, max(total_cases) AS total_cases, max(total_deaths) AS total_deaths
FROM (SELECT * FROM clean_cases WHERE continent IS NOT NULL) c GROUP BY location, month ORDER BY location, month
