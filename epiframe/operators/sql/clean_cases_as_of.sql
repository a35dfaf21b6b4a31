, asof_typed AS (
    SELECT iso_code, continent, location, CAST(substr(trim(date), 1, 10) AS DATE) AS date,
        CAST(trunc(CASE WHEN regexp_full_match(trim(population), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(trim(population) AS DOUBLE)) THEN TRY_CAST(trim(population) AS DOUBLE) END) AS BIGINT) AS population,
        CAST(trunc(CASE WHEN regexp_full_match(trim(total_cases), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(trim(total_cases) AS DOUBLE)) THEN TRY_CAST(trim(total_cases) AS DOUBLE) END) AS BIGINT) AS total_cases,
        CAST(trunc(CASE WHEN regexp_full_match(trim(total_deaths), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(trim(total_deaths) AS DOUBLE)) THEN TRY_CAST(trim(total_deaths) AS DOUBLE) END) AS BIGINT) AS total_deaths,
        CAST(trunc(CASE WHEN regexp_full_match(trim(new_cases), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(trim(new_cases) AS DOUBLE)) THEN TRY_CAST(trim(new_cases) AS DOUBLE) END) AS BIGINT) AS new_cases,
        CAST(trunc(CASE WHEN regexp_full_match(trim(new_deaths), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(trim(new_deaths) AS DOUBLE)) THEN TRY_CAST(trim(new_deaths) AS DOUBLE) END) AS BIGINT) AS new_deaths,
        CASE WHEN regexp_full_match(trim(new_cases_smoothed), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(trim(new_cases_smoothed) AS DOUBLE)) THEN TRY_CAST(trim(new_cases_smoothed) AS DOUBLE) END AS new_cases_smoothed,
        CASE WHEN regexp_full_match(trim(new_deaths_smoothed), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(trim(new_deaths_smoothed) AS DOUBLE)) THEN TRY_CAST(trim(new_deaths_smoothed) AS DOUBLE) END AS new_deaths_smoothed,
        CASE WHEN regexp_full_match(trim(total_cases_per_million), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(trim(total_cases_per_million) AS DOUBLE)) THEN TRY_CAST(trim(total_cases_per_million) AS DOUBLE) END AS total_cases_per_million,
        CASE WHEN regexp_full_match(trim(new_cases_per_million), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(trim(new_cases_per_million) AS DOUBLE)) THEN TRY_CAST(trim(new_cases_per_million) AS DOUBLE) END AS new_cases_per_million,
        CASE WHEN regexp_full_match(trim(total_deaths_per_million), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(trim(total_deaths_per_million) AS DOUBLE)) THEN TRY_CAST(trim(total_deaths_per_million) AS DOUBLE) END AS total_deaths_per_million,
        CASE WHEN regexp_full_match(trim(new_deaths_per_million), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(trim(new_deaths_per_million) AS DOUBLE)) THEN TRY_CAST(trim(new_deaths_per_million) AS DOUBLE) END AS new_deaths_per_million,
        CASE WHEN regexp_full_match(trim(new_cases_smoothed_per_million), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(trim(new_cases_smoothed_per_million) AS DOUBLE)) THEN TRY_CAST(trim(new_cases_smoothed_per_million) AS DOUBLE) END AS new_cases_smoothed_per_million,
        CASE WHEN regexp_full_match(trim(new_deaths_smoothed_per_million), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(trim(new_deaths_smoothed_per_million) AS DOUBLE)) THEN TRY_CAST(trim(new_deaths_smoothed_per_million) AS DOUBLE) END AS new_deaths_smoothed_per_million,
        CASE WHEN regexp_full_match(trim(reproduction_rate), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(trim(reproduction_rate) AS DOUBLE)) THEN TRY_CAST(trim(reproduction_rate) AS DOUBLE) END AS reproduction_rate,
        CAST(total_cases IS NOT NULL AS INTEGER) + CAST(new_cases IS NOT NULL AS INTEGER) + CAST(total_deaths IS NOT NULL AS INTEGER) + CAST(new_deaths IS NOT NULL AS INTEGER) + CAST(new_cases_smoothed IS NOT NULL AS INTEGER) + CAST(new_deaths_smoothed IS NOT NULL AS INTEGER) AS completeness
    FROM case_reports WHERE release_ts <= TIMESTAMPTZ '2022-07-01 00:00:00+00'
),
asof_ranked AS (SELECT *, row_number() OVER (PARTITION BY location, date ORDER BY completeness DESC, iso_code DESC NULLS LAST, continent DESC NULLS LAST, population DESC NULLS LAST, total_cases DESC NULLS LAST, total_deaths DESC NULLS LAST, new_cases DESC NULLS LAST, new_deaths DESC NULLS LAST, new_cases_smoothed DESC NULLS LAST, new_deaths_smoothed DESC NULLS LAST, total_cases_per_million DESC NULLS LAST, new_cases_per_million DESC NULLS LAST, total_deaths_per_million DESC NULLS LAST, new_deaths_per_million DESC NULLS LAST, new_cases_smoothed_per_million DESC NULLS LAST, new_deaths_smoothed_per_million DESC NULLS LAST, reproduction_rate DESC NULLS LAST) AS rn FROM asof_typed)
SELECT * EXCLUDE (completeness, rn) FROM asof_ranked WHERE rn = 1
