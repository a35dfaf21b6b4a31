, periods AS (
    SELECT continent, location, CAST(date_trunc('month', date) AS DATE) AS month, new_cases, new_deaths, total_cases, total_deaths FROM clean_cases WHERE continent IS NOT NULL
    UNION ALL
    SELECT continent, location, NULL, new_cases, new_deaths, total_cases, total_deaths FROM clean_cases WHERE continent IS NOT NULL
),
filed AS (SELECT continent, location, month, sum(new_cases) AS nc, sum(new_deaths) AS nd, max(total_cases) AS tc, max(total_deaths) AS td FROM periods GROUP BY ALL),
unfiled AS (SELECT location, month, sum(new_cases) AS nc, sum(new_deaths) AS nd, max(total_cases) AS tc, max(total_deaths) AS td FROM periods GROUP BY ALL)
SELECT 'location' AS region_level, continent, location, month, CAST(nc AS BIGINT) AS new_cases, CAST(nd AS BIGINT) AS new_deaths, tc AS total_cases, td AS total_deaths FROM filed
UNION ALL
SELECT 'continent', continent, NULL, month, CAST(sum(nc) AS BIGINT), CAST(sum(nd) AS BIGINT), CAST(sum(tc) AS BIGINT), CAST(sum(td) AS BIGINT) FROM filed GROUP BY continent, month
UNION ALL
SELECT 'world', NULL, NULL, month, CAST(sum(nc) AS BIGINT), CAST(sum(nd) AS BIGINT), CAST(sum(tc) AS BIGINT), CAST(sum(td) AS BIGINT) FROM unfiled GROUP BY month
