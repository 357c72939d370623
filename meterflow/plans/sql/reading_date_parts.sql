-- Date parts of every reading (DuckDB dialect).
SELECT id, date, hour(date) AS hour, day(date) AS day, month(date) AS month,
       CAST(strftime(date, '%U') AS INTEGER) AS week,
       CAST(date AS DATE) - CAST(dayofweek(date) AS INTEGER) AS week_start
FROM consumptions
