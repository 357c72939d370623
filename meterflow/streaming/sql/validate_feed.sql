-- Feed messages that break a rule, once each, with the rules they break (DuckDB dialect).
WITH messages AS (
    SELECT message_id, received_at, ssno, date, active, inductive, capacitive, hno, facility_id
    FROM reading_feed
    QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY received_at) = 1
)
SELECT message_id, received_at, ssno, date, reasons FROM (
    SELECT *, list_filter([
        CASE WHEN ssno IS NULL THEN 'null_ssno' END,
        CASE WHEN date IS NULL THEN 'null_date' END,
        CASE WHEN active IS NULL OR inductive IS NULL OR capacitive IS NULL THEN 'null_register' END,
        CASE WHEN active < 0 OR inductive < 0 OR capacitive < 0 THEN 'negative_register' END,
        CASE WHEN date > received_at THEN 'future_date' END], lambda x: x IS NOT NULL) AS reasons
    FROM messages
) checked WHERE len(reasons) > 0
