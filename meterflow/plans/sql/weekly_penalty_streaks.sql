-- Each meter's longest run of penalized calendar weeks (DuckDB dialect).
WITH weeks AS (
    SELECT DISTINCT ssno, CAST(date AS DATE) - CAST(dayofweek(date) AS INTEGER) AS week FROM (
    WITH snap AS (
        SELECT f.ssno, f.userId, MAX(c.date) AS date, MAX(c.active) AS active,
               MAX(c.inductive) AS inductive, MAX(c.capacitive) AS capacitive
        FROM consumptions c JOIN firm_list f ON c.ssno = f.ssno
        GROUP BY f.ssno, f.userId, CAST(c.date AS DATE) - CAST(dayofweek(c.date) AS INTEGER)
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
        SELECT * FROM steps WHERE rn >= 2
    ), shaped AS (
        SELECT facility, district, date, active, capacitive, inductive, ssno, userId,
               round_even(d_active * 100, 0) / 100 + 0.0 AS active_cons,
               round_even(d_inductive * 100, 0) / 100 + 0.0 AS inductive_cons,
               round_even(d_capacitive * 100, 0) / 100 + 0.0 AS capacitive_cons,
               CASE WHEN d_active = 0 THEN 1.0
                    ELSE round_even(d_inductive / nullif(denominator, 0) * 100 * 10000, 0) / 10000 + 0.0
               END AS inductive_ratio,
               CASE WHEN d_active = 0 THEN 1.0
                    ELSE round_even(d_capacitive / nullif(denominator, 0) * 100 * 10000, 0) / 10000 + 0.0
               END AS capacitive_ratio
        FROM chosen
    )
    SELECT *, (inductive_ratio >= 20 OR capacitive_ratio >= 15) AS penalized FROM shaped
) report WHERE penalized
), islands AS (
    SELECT ssno, week, week - CAST(7 * row_number() OVER (PARTITION BY ssno ORDER BY week) AS INTEGER) AS island FROM weeks
), runs AS (
    SELECT ssno, CAST(count(*) AS INTEGER) AS longest_streak, min(week) AS streak_start, max(week) AS streak_end
    FROM islands GROUP BY ssno, island
)
SELECT ssno, longest_streak, streak_start, streak_end FROM runs
QUALIFY row_number() OVER (PARTITION BY ssno ORDER BY longest_streak DESC, streak_start) = 1
