-- Every loaded reading with its columns as stored (DuckDB dialect).
SELECT * FROM consumptions
