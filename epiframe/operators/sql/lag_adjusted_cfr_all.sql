, s AS (SELECT location, date, new_deaths_smoothed,
        lag(new_cases_smoothed, 14) OVER (PARTITION BY location ORDER BY date) AS cases_14_days_ago
    FROM clean_cases WHERE continent IS NOT NULL AND new_cases_smoothed IS NOT NULL AND new_deaths_smoothed IS NOT NULL),
r AS (SELECT *, CAST(CAST(100.0 * new_deaths_smoothed / cases_14_days_ago AS VARCHAR) AS DECIMAL(10,2)) AS lag_cfr_14_pct FROM s WHERE cases_14_days_ago >= 10000)
, k AS (SELECT *, row_number() OVER (PARTITION BY location ORDER BY lag_cfr_14_pct DESC NULLS LAST, date) AS rk FROM r)
SELECT location, date, new_deaths_smoothed, cases_14_days_ago, lag_cfr_14_pct FROM k WHERE rk <= 30 ORDER BY location, lag_cfr_14_pct DESC, date
