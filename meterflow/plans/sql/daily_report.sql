-- Daily consumption per registered meter, over cyclic day-of-month buckets (DuckDB dialect).
WITH snap AS (
    SELECT f.ssno, f.userId, MAX(c.date) AS date, MAX(c.active) AS active,
           MAX(c.inductive) AS inductive, MAX(c.capacitive) AS capacitive
    FROM consumptions c JOIN firm_list f ON c.ssno = f.ssno
    GROUP BY f.ssno, f.userId, day(c.date)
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
    SELECT * FROM steps WHERE rn BETWEEN 2 AND 1001
), shaped AS (
    SELECT facility, district, date, active, capacitive, inductive, ssno, userId,
           round_even(d_active * 100, 0) / 100 + 0.0 AS active_cons,
           round_even(d_inductive * 100, 0) / 100 + 0.0 AS inductive_cons,
           round_even(d_capacitive * 100, 0) / 100 + 0.0 AS capacitive_cons
    FROM chosen
)
SELECT * FROM shaped
