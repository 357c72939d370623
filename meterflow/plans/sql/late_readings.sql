-- Readings inserted more than a day after they were taken (DuckDB dialect).
SELECT id, ssno, date, createdAt, date_diff('microsecond', date, createdAt) / 3600000000.0 AS delay_hours
FROM consumptions
WHERE date IS NOT NULL AND createdAt IS NOT NULL AND createdAt > date + INTERVAL 24 HOUR
