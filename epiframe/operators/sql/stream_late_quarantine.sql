, rows AS (SELECT location, CAST(substr(trim(date), 1, 10) AS DATE) AS date, release_ts FROM case_reports),
per_ts AS (SELECT release_ts, max(date) AS d FROM rows GROUP BY release_ts),
wm AS (SELECT release_ts, max(d) OVER (ORDER BY release_ts ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS watermark FROM per_ts)
SELECT rows.location, rows.date, rows.release_ts, CAST(wm.watermark - rows.date AS INTEGER) AS lag_days
FROM rows JOIN wm ON wm.release_ts = rows.release_ts WHERE wm.watermark - rows.date > 30
