-- Per-meter profile of the raw readings (DuckDB dialect).
SELECT ssno, count(*) AS readings,
       count(*) FILTER (WHERE date IS NULL) AS null_dates,
       count(*) FILTER (WHERE active IS NULL OR inductive IS NULL OR capacitive IS NULL) AS incomplete,
       min(date) AS first_date, max(date) AS last_date, min(active) AS min_active, max(active) AS max_active
FROM consumptions GROUP BY ssno
