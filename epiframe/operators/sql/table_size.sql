SELECT CAST(count(*) AS BIGINT) AS total_rows, CAST(count(DISTINCT location) AS BIGINT) AS distinct_locations FROM case_reports
