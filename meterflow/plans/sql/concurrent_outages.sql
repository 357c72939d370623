-- Per district the most meters silent together, and the earliest time with that many (DuckDB dialect).
WITH members AS (
    SELECT DISTINCT ssno, district FROM firm_list WHERE ssno IS NOT NULL
), times AS (
    SELECT DISTINCT ssno, date FROM consumptions WHERE ssno IS NOT NULL AND date IS NOT NULL
), pairs AS (
    SELECT ssno, lag(date) OVER (PARTITION BY ssno ORDER BY date) AS gap_start, date AS gap_end FROM times
), silent AS (
    SELECT district, gap_start, gap_end FROM pairs JOIN members USING (ssno) WHERE gap_end > gap_start + INTERVAL 72 HOUR
), steps AS (
    SELECT district, moment, sum(step) AS step
    FROM (SELECT district, gap_start AS moment, 1 AS step FROM silent UNION ALL SELECT district, gap_end, -1 FROM silent)
    GROUP BY district, moment HAVING sum(step) <> 0
), totals AS (
    SELECT district, moment, sum(step) OVER w AS total, lead(moment) OVER w AS until
    FROM steps WINDOW w AS (PARTITION BY district ORDER BY moment)
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY district ORDER BY total DESC, moment) AS place FROM totals
), counted AS (
    SELECT district, count(DISTINCT ssno) AS meters FROM members WHERE ssno IN (SELECT ssno FROM times) GROUP BY district
)
SELECT r.district, r.total::BIGINT, r.moment, r.until, c.meters
FROM ranked r JOIN counted c ON r.district IS NOT DISTINCT FROM c.district WHERE place = 1
