-- Readings that break a rule, with the rules they break (DuckDB dialect).
SELECT id, ssno, date, reasons FROM (
    SELECT *, list_filter([
        CASE WHEN ssno IS NULL THEN 'null_ssno' END,
        CASE WHEN date IS NULL THEN 'null_date' END,
        CASE WHEN active IS NULL OR inductive IS NULL OR capacitive IS NULL THEN 'null_register' END,
        CASE WHEN active < 0 OR inductive < 0 OR capacitive < 0 THEN 'negative_register' END,
        CASE WHEN ssno IS NOT NULL AND ssno NOT IN (SELECT ssno FROM firm_list WHERE ssno IS NOT NULL)
             THEN 'unregistered' END,
        CASE WHEN date > createdAt THEN 'read_after_insert' END], lambda x: x IS NOT NULL) AS reasons
    FROM consumptions
) checked WHERE len(reasons) > 0
