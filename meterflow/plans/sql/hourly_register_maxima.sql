-- Register maxima per meter and calendar hour (DuckDB dialect).
SELECT ssno, date_trunc('hour', date) AS hour_start, max(date) AS max_date, max(active) AS max_active,
       max(inductive) AS max_inductive, max(capacitive) AS max_capacitive, count(*) AS readings
FROM consumptions WHERE ssno IS NOT NULL
GROUP BY ssno, date_trunc('hour', date)
