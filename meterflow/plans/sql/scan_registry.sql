-- Every registry row with its columns as stored (DuckDB dialect).
SELECT * FROM firm_list
