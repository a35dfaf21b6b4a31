, asof_typed AS (
    SELECT iso_code, continent, location, CAST(substr(trim(date), 1, 10) AS DATE) AS date,
        CAST(trunc(CASE WHEN regexp_full_match(trim(new_vaccinations), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(trim(new_vaccinations) AS DOUBLE)) THEN TRY_CAST(trim(new_vaccinations) AS DOUBLE) END) AS BIGINT) AS new_vaccinations,
        CAST(trunc(CASE WHEN regexp_full_match(trim(total_vaccinations), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(trim(total_vaccinations) AS DOUBLE)) THEN TRY_CAST(trim(total_vaccinations) AS DOUBLE) END) AS BIGINT) AS total_vaccinations,
        CAST(trunc(CASE WHEN regexp_full_match(trim(people_vaccinated), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(trim(people_vaccinated) AS DOUBLE)) THEN TRY_CAST(trim(people_vaccinated) AS DOUBLE) END) AS BIGINT) AS people_vaccinated,
        CAST(trunc(CASE WHEN regexp_full_match(trim(people_fully_vaccinated), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(trim(people_fully_vaccinated) AS DOUBLE)) THEN TRY_CAST(trim(people_fully_vaccinated) AS DOUBLE) END) AS BIGINT) AS people_fully_vaccinated,
        CAST(trunc(CASE WHEN regexp_full_match(trim(total_boosters), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(trim(total_boosters) AS DOUBLE)) THEN TRY_CAST(trim(total_boosters) AS DOUBLE) END) AS BIGINT) AS total_boosters,
        CASE WHEN regexp_full_match(trim(positive_rate), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(trim(positive_rate) AS DOUBLE)) THEN TRY_CAST(trim(positive_rate) AS DOUBLE) END AS positive_rate,
        CAST(new_vaccinations IS NOT NULL AS INTEGER) + CAST(total_vaccinations IS NOT NULL AS INTEGER) + CAST(people_vaccinated IS NOT NULL AS INTEGER) + CAST(people_fully_vaccinated IS NOT NULL AS INTEGER) AS completeness
    FROM vaccination_reports WHERE release_ts <= TIMESTAMPTZ '2022-07-01 00:00:00+00'
),
asof_ranked AS (SELECT *, row_number() OVER (PARTITION BY location, date ORDER BY completeness DESC, iso_code DESC NULLS LAST, continent DESC NULLS LAST, new_vaccinations DESC NULLS LAST, total_vaccinations DESC NULLS LAST, people_vaccinated DESC NULLS LAST, people_fully_vaccinated DESC NULLS LAST, total_boosters DESC NULLS LAST, positive_rate DESC NULLS LAST) AS rn FROM asof_typed)
SELECT * EXCLUDE (completeness, rn) FROM asof_ranked WHERE rn = 1
