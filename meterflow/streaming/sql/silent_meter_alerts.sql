-- Meters not heard for more than three days, and when they were heard again (DuckDB dialect).
WITH messages AS (
    SELECT message_id, min(received_at) AS heard, any_value(ssno) AS ssno FROM reading_feed GROUP BY message_id
), history AS (
    SELECT ssno, max(createdAt) AS heard FROM consumptions
    WHERE ssno IS NOT NULL AND createdAt IS NOT NULL GROUP BY ssno
), times AS (
    SELECT ssno, heard FROM history
    UNION
    SELECT m.ssno, m.heard FROM messages m LEFT JOIN history h ON m.ssno = h.ssno
    WHERE m.ssno IS NOT NULL AND (h.heard IS NULL OR m.heard > h.heard)
), pairs AS (
    SELECT ssno, heard AS silent_since, lead(heard) OVER (PARTITION BY ssno ORDER BY heard) AS resumed_at FROM times
)
SELECT ssno, silent_since, resumed_at FROM pairs
WHERE coalesce(resumed_at, (SELECT max(received_at) FROM reading_feed)) > silent_since + INTERVAL 72 HOUR
