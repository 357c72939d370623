-- Registry rows with a meter and distinct meters (DuckDB dialect).
SELECT count(ssno) AS registry_rows, count(DISTINCT ssno) AS meters FROM firm_list
