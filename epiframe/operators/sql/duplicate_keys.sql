SELECT location, date, CAST(count(*) AS BIGINT) AS rows_for_same_day FROM case_reports GROUP BY location, date HAVING count(*) > 1 ORDER BY rows_for_same_day DESC, location, date
