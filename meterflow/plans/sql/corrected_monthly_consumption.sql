-- Monthly consumption from register rises, without swaps and glitches (DuckDB dialect).
WITH latest AS (
    SELECT 'active' AS register, ssno, date, arg_max(active, id) AS value FROM consumptions
    WHERE ssno IS NOT NULL AND date IS NOT NULL AND active IS NOT NULL GROUP BY ssno, date
    UNION ALL
    SELECT 'inductive' AS register, ssno, date, arg_max(inductive, id) AS value FROM consumptions
    WHERE ssno IS NOT NULL AND date IS NOT NULL AND inductive IS NOT NULL GROUP BY ssno, date
    UNION ALL
    SELECT 'capacitive' AS register, ssno, date, arg_max(capacitive, id) AS value FROM consumptions
    WHERE ssno IS NOT NULL AND date IS NOT NULL AND capacitive IS NOT NULL GROUP BY ssno, date
), beside AS (
    SELECT *, lag(value) OVER w AS before, lead(value) OVER w AS after
    FROM latest WINDOW w AS (PARTITION BY register, ssno ORDER BY date)
), kept AS (
    SELECT register, ssno, date, value FROM beside
    WHERE NOT coalesce(before <= after AND (value < before OR value > after), false)
), steps AS (
    SELECT *, lag(date) OVER w AS since, value - lag(value) OVER w AS rise
    FROM kept WINDOW w AS (PARTITION BY register, ssno ORDER BY date)
), months AS (
    SELECT ssno, CAST(date_trunc('month', date) AS DATE) AS month,
           sum(greatest(rise, 0)) FILTER (register = 'active') AS active_cons,
           sum(greatest(rise, 0)) FILTER (register = 'inductive') AS inductive_cons,
           sum(greatest(rise, 0)) FILTER (register = 'capacitive') AS capacitive_cons
    FROM steps WHERE rise IS NOT NULL GROUP BY ALL
), ratios AS (
    SELECT *, CASE WHEN active_cons = 0 THEN 0 ELSE 100 * inductive_cons / active_cons END AS inductive_ratio,
           CASE WHEN active_cons = 0 THEN 0 ELSE 100 * capacitive_cons / active_cons END AS capacitive_ratio
    FROM months
)
SELECT *, round_even(inductive_ratio, 4) >= 20 OR round_even(capacitive_ratio, 4) >= 15 AS penalized FROM ratios
