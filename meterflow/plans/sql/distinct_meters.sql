-- Each registered meter with its row and owner counts (DuckDB dialect).
SELECT ssno, count(*) AS registry_rows, count(DISTINCT userId) AS owners
FROM firm_list WHERE ssno IS NOT NULL GROUP BY ssno
