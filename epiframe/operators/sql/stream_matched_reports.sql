, cases_released AS (
    SELECT location, CAST(substr(trim(date), 1, 10) AS DATE) AS date, release_ts,
        CAST(trunc(CASE WHEN regexp_full_match(trim(new_cases), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(trim(new_cases) AS DOUBLE)) THEN TRY_CAST(trim(new_cases) AS DOUBLE) END) AS BIGINT) AS new_cases
    FROM case_reports
),
doses_released AS (
    SELECT location, CAST(substr(trim(date), 1, 10) AS DATE) AS date, release_ts,
        CAST(trunc(CASE WHEN regexp_full_match(trim(new_vaccinations), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(trim(new_vaccinations) AS DOUBLE)) THEN TRY_CAST(trim(new_vaccinations) AS DOUBLE) END) AS BIGINT) AS new_vaccinations
    FROM vaccination_reports
)
SELECT c.location, c.date, c.release_ts AS case_release_ts, v.release_ts AS vaccination_release_ts, c.new_cases, v.new_vaccinations
FROM cases_released c JOIN doses_released v ON c.location = v.location AND c.date = v.date
    AND v.release_ts BETWEEN c.release_ts - INTERVAL 168 HOURS AND c.release_ts + INTERVAL 168 HOURS
