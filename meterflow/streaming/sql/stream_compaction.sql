-- Register maxima per meter and calendar hour over readings and every feed row (DuckDB dialect).
WITH readings AS (
    SELECT ssno, date, active, inductive, capacitive FROM consumptions
    UNION ALL
    SELECT ssno, date, active, inductive, capacitive FROM reading_feed
)
SELECT ssno, date_trunc('hour', date) AS hour_start, max(date) AS max_date, max(active) AS max_active,
       max(inductive) AS max_inductive, max(capacitive) AS max_capacitive, count(*) AS readings
FROM readings WHERE ssno IS NOT NULL
GROUP BY ssno, date_trunc('hour', date)
