-- Feed messages delivered more than once (DuckDB dialect).
SELECT message_id, count(*) AS deliveries, count(DISTINCT received_at) AS arrivals,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM reading_feed GROUP BY message_id HAVING count(*) > 1
