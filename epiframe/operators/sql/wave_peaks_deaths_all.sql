, s AS (SELECT location, date, new_deaths_smoothed AS v,
        lag(new_deaths_smoothed) OVER (PARTITION BY location ORDER BY date) AS prev,
        lead(new_deaths_smoothed) OVER (PARTITION BY location ORDER BY date) AS nxt
    FROM clean_cases WHERE continent IS NOT NULL AND new_deaths_smoothed IS NOT NULL),
pk AS (SELECT location, date AS peak_date, v FROM s WHERE v >= coalesce(prev, -1) AND v > coalesce(nxt, -1))
, r AS (SELECT *, row_number() OVER (PARTITION BY location ORDER BY v DESC, peak_date) AS rk FROM pk)
SELECT location, peak_date, v AS peak_new_deaths_7d_avg FROM r WHERE rk <= 5 ORDER BY location, v DESC, peak_date
