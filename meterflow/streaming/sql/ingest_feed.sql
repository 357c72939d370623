-- The readings table after loading each feed message once, numbered after the largest id (DuckDB dialect).
WITH messages AS (
    SELECT message_id, received_at, ssno, date, active, inductive, capacitive, hno, facility_id
    FROM reading_feed
    QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY received_at) = 1
)
SELECT * FROM consumptions
UNION ALL
SELECT (SELECT max(id) FROM consumptions) + row_number() OVER (ORDER BY received_at, message_id) AS id,
       date, active, inductive, capacitive, hno, ssno, facility_id, received_at AS createdAt, received_at AS updatedAt
FROM messages
