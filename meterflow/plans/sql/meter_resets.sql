-- Readings whose active register went down (DuckDB dialect).
WITH ordered AS (
    SELECT id, ssno, date, active,
           lag(id) OVER w AS prev_id, lag(date) OVER w AS prev_date, lag(active) OVER w AS prev_active
    FROM consumptions
    WHERE ssno IS NOT NULL AND date IS NOT NULL AND active IS NOT NULL
    WINDOW w AS (PARTITION BY ssno ORDER BY date, id)
)
SELECT id, ssno, date, active, prev_id, prev_date, prev_active, prev_active - active AS "drop"
FROM ordered WHERE active < prev_active
