, doses AS (
    SELECT location, CAST(substr(trim(date), 1, 10) AS DATE) AS date, release_ts,
        CAST(trunc(CASE WHEN regexp_full_match(trim(total_vaccinations), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(trim(total_vaccinations) AS DOUBLE)) THEN TRY_CAST(trim(total_vaccinations) AS DOUBLE) END) AS BIGINT) AS total
    FROM vaccination_reports
),
reports AS (
    SELECT row_number() OVER () AS number, location, CAST(substr(trim(date), 1, 10) AS DATE) AS date, release_ts,
        CAST(trunc(CASE WHEN regexp_full_match(trim(total_cases), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(trim(total_cases) AS DOUBLE)) THEN TRY_CAST(trim(total_cases) AS DOUBLE) END) AS BIGINT) AS total_cases
    FROM case_reports
)
SELECT r.location, r.date, r.release_ts, r.total_cases, d.date AS vaccination_date, d.release_ts AS vaccination_release_ts, d.total AS total_vaccinations
FROM reports r LEFT JOIN doses d ON d.location = r.location AND d.release_ts <= r.release_ts AND d.total IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY r.number ORDER BY d.date DESC NULLS LAST, d.release_ts DESC, d.total DESC) = 1
