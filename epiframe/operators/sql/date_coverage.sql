SELECT min(CAST(substr(trim(date), 1, 10) AS DATE)) AS dataset_start_date, max(CAST(substr(trim(date), 1, 10) AS DATE)) AS dataset_end_date FROM case_reports
