-- Calendar-month active consumption against the month before (DuckDB dialect).
WITH monthly AS (
    SELECT ssno, CAST(date_trunc('month', date) AS DATE) AS month, sum(active_cons) AS active_cons
    FROM (
    WITH snap AS (
        SELECT f.ssno, f.userId, MAX(c.date) AS date, MAX(c.active) AS active,
               MAX(c.inductive) AS inductive, MAX(c.capacitive) AS capacitive
        FROM consumptions c JOIN firm_list f ON c.ssno = f.ssno
        GROUP BY f.ssno, f.userId, date_trunc('month', c.date)
    ), steps AS (
        SELECT f.facility, f.district, s.date, s.active, s.capacitive, s.inductive, s.ssno, s.userId,
               s.active - coalesce(lag(s.active) OVER w, 0) AS d_active,
               s.inductive - coalesce(lag(s.inductive) OVER w, 0) AS d_inductive,
               s.capacitive - coalesce(lag(s.capacitive) OVER w, 0) AS d_capacitive,
               s.active - lag(s.active) OVER w AS denominator,
               row_number() OVER w AS rn
        FROM snap s JOIN firm_list f ON s.ssno = f.ssno
        WINDOW w AS (PARTITION BY s.ssno ORDER BY s.date ASC NULLS FIRST, s.userId ASC NULLS FIRST,
                     f.facility ASC NULLS FIRST, f.district ASC NULLS FIRST)
    ), chosen AS (
        SELECT * FROM steps
    ), shaped AS (
        SELECT facility, district, date, active, capacitive, inductive, ssno, userId, rn,
               round_even(d_active * 100, 0) / 100 + 0.0 AS active_cons,
               round_even(d_inductive * 100, 0) / 100 + 0.0 AS inductive_cons,
               round_even(d_capacitive * 100, 0) / 100 + 0.0 AS capacitive_cons,
               CASE WHEN d_active = 0 THEN 0.0
                    ELSE round_even(d_inductive / nullif(denominator, 0) * 100 * 10000, 0) / 10000 + 0.0
               END AS inductive_ratio,
               CASE WHEN d_active = 0 THEN 0.0
                    ELSE round_even(d_capacitive / nullif(denominator, 0) * 100 * 10000, 0) / 10000 + 0.0
               END AS capacitive_ratio
        FROM chosen
    )
    SELECT *, (inductive_ratio >= 20 OR capacitive_ratio >= 15) AS penalized FROM shaped
) history
    WHERE rn > 1 GROUP BY ssno, CAST(date_trunc('month', date) AS DATE)
), paired AS (
    SELECT m.ssno, m.month, m.active_cons, p.active_cons AS prev_active_cons
    FROM monthly m LEFT JOIN monthly p ON p.ssno = m.ssno AND p.month = CAST(m.month - INTERVAL 1 MONTH AS DATE)
)
SELECT *, active_cons - prev_active_cons AS change,
       CASE WHEN prev_active_cons <> 0 THEN (active_cons - prev_active_cons) / prev_active_cons * 100 END AS change_pct
FROM paired
