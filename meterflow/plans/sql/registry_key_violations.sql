-- Registry meter numbers that are NULL or repeated (DuckDB dialect).
SELECT ssno, count(*) AS rows FROM firm_list
GROUP BY ssno HAVING ssno IS NULL OR count(*) > 1
