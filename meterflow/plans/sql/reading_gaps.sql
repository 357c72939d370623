-- Periods of more than three days without a reading (DuckDB dialect).
WITH times AS (
    SELECT DISTINCT ssno, date FROM consumptions WHERE ssno IS NOT NULL AND date IS NOT NULL
), pairs AS (
    SELECT ssno, lag(date) OVER (PARTITION BY ssno ORDER BY date) AS gap_start, date AS gap_end FROM times
)
SELECT ssno, gap_start, gap_end, date_diff('microsecond', gap_start, gap_end) / 3600000000.0 AS gap_hours
FROM pairs WHERE gap_start IS NOT NULL AND gap_end > gap_start + INTERVAL 72 HOUR
