-- Registry without the rows of deleted owners (DuckDB dialect).
SELECT * FROM firm_list WHERE userId IS NULL OR userId NOT IN (SELECT old_id FROM owner_changes WHERE new_id IS NULL)
