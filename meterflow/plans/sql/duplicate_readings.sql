-- Meter readings stored more than once for one meter and time (DuckDB dialect).
WITH triples AS (
    SELECT ssno, date, active, inductive, capacitive, count(*) AS n, min(id) AS min_id, max(id) AS max_id
    FROM consumptions WHERE ssno IS NOT NULL AND date IS NOT NULL
    GROUP BY ssno, date, active, inductive, capacitive
)
SELECT ssno, date, CAST(sum(n) AS BIGINT) AS rows, count(*) AS variants, min(min_id) AS min_id, max(max_id) AS max_id
FROM triples GROUP BY ssno, date HAVING sum(n) > 1
