-- Monthly summary rows whose owner is not a known user (DuckDB dialect).
SELECT * FROM (
    SELECT row_number() OVER (ORDER BY ssno ASC, date DESC NULLS LAST, facility ASC NULLS FIRST, district ASC NULLS FIRST, active ASC NULLS FIRST, capacitive ASC NULLS FIRST, inductive ASC NULLS FIRST, userId ASC NULLS FIRST, active_cons ASC NULLS FIRST, inductive_cons ASC NULLS FIRST, capacitive_cons ASC NULLS FIRST, inductive_ratio ASC NULLS FIRST, capacitive_ratio ASC NULLS FIRST, penalized ASC NULLS FIRST) AS id,
           facility, district, date, active, capacitive, inductive, ssno, userId, active_cons, inductive_cons, capacitive_cons, inductive_ratio, capacitive_ratio, penalized, 
           NULL::TIMESTAMP AS createdAt, NULL::TIMESTAMP AS updatedAt
    FROM (
        WITH snap AS (
            SELECT f.ssno, f.userId, MAX(c.date) AS date, MAX(c.active) AS active,
                   MAX(c.inductive) AS inductive, MAX(c.capacitive) AS capacitive
            FROM consumptions c JOIN firm_list f ON c.ssno = f.ssno
            GROUP BY f.ssno, f.userId, month(c.date)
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
            SELECT * FROM (
                SELECT *, min(CASE WHEN date IS NOT DISTINCT FROM latest_date THEN rn END)
                              OVER (PARTITION BY ssno) AS first_rn
                FROM (SELECT *, max(date) OVER (PARTITION BY ssno) AS latest_date FROM steps) l
            ) t WHERE rn = first_rn
        ), shaped AS (
            SELECT facility, district, date, active, capacitive, inductive, ssno, userId,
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
    ) report
) summary
WHERE userId IS NOT NULL AND userId NOT IN (SELECT id FROM users)
