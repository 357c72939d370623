-- Reading meters with no registry row (DuckDB dialect).
SELECT ssno, count(*) AS readings, min(date) AS first_date, max(date) AS last_date
FROM consumptions
WHERE ssno IS NOT NULL AND ssno NOT IN (SELECT ssno FROM firm_list WHERE ssno IS NOT NULL)
GROUP BY ssno
