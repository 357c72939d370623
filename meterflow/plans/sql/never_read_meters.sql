-- Registered meters with no reading (DuckDB dialect).
SELECT ssno, count(*) AS registry_rows FROM firm_list
WHERE ssno IS NOT NULL AND ssno NOT IN (SELECT ssno FROM consumptions WHERE ssno IS NOT NULL)
GROUP BY ssno
