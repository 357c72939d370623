-- Per arrival day: deliveries, first deliveries, late readings among them and their meters (DuckDB dialect).
WITH messages AS (
    SELECT message_id, received_at, ssno, date, active, inductive, capacitive, hno, facility_id
    FROM reading_feed
    QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY received_at) = 1
)
, delivered AS (
    SELECT CAST(received_at AS DATE) AS day, count(*) AS deliveries FROM reading_feed GROUP BY 1
), taken AS (
    SELECT CAST(received_at AS DATE) AS day, count(*) AS messages,
           count(*) FILTER (WHERE date < received_at - INTERVAL 24 HOUR) AS late,
           count(DISTINCT ssno) AS meters
    FROM messages GROUP BY 1
)
SELECT day, deliveries, coalesce(messages, 0) AS messages, coalesce(late, 0) AS late, coalesce(meters, 0) AS meters
FROM delivered LEFT JOIN taken USING (day)
