, delays AS (SELECT location, CAST(substr(trim(date), 1, 10) AS DATE) AS date, release_ts, CAST(floor((epoch_us(release_ts) - epoch_us(CAST(CAST(substr(trim(date), 1, 10) AS DATE) AS TIMESTAMP))) / 86400000000.0) AS INTEGER) AS delay_days FROM case_reports)
SELECT location, date, release_ts, delay_days FROM delays WHERE delay_days > 7
