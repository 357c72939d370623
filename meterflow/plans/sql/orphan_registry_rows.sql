-- Registry rows whose owner is not a known user (DuckDB dialect).
SELECT * FROM firm_list
WHERE userId IS NOT NULL AND userId NOT IN (SELECT id FROM users)
