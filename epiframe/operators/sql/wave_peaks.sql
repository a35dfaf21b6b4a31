, s AS (SELECT location, date, new_cases_smoothed AS v,
        lag(new_cases_smoothed) OVER (PARTITION BY location ORDER BY date) AS prev,
        lead(new_cases_smoothed) OVER (PARTITION BY location ORDER BY date) AS nxt
    FROM clean_cases WHERE continent IS NOT NULL AND new_cases_smoothed IS NOT NULL AND location = (SELECT focus_country FROM run_params)),
pk AS (SELECT location, date AS peak_date, v FROM s WHERE v >= coalesce(prev, -1) AND v > coalesce(nxt, -1))
SELECT location, peak_date, v AS peak_new_cases_7d_avg FROM pk ORDER BY v DESC, peak_date LIMIT 5
