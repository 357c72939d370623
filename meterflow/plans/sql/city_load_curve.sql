-- Active energy per city and calendar hour, rises spread evenly over their time (DuckDB dialect).
WITH latest AS (
    SELECT 'active' AS register, ssno, date, arg_max(active, id) AS value FROM consumptions
    WHERE ssno IS NOT NULL AND date IS NOT NULL AND active IS NOT NULL GROUP BY ssno, date
), beside AS (
    SELECT *, lag(value) OVER w AS before, lead(value) OVER w AS after
    FROM latest WINDOW w AS (PARTITION BY register, ssno ORDER BY date)
), kept AS (
    SELECT register, ssno, date, value FROM beside
    WHERE NOT coalesce(before <= after AND (value < before OR value > after), false)
), steps AS (
    SELECT *, lag(date) OVER w AS since, value - lag(value) OVER w AS rise
    FROM kept WINDOW w AS (PARTITION BY register, ssno ORDER BY date)
), hours AS (
    SELECT *, unnest(generate_series(date_trunc('hour', since), date_trunc('hour', date), INTERVAL 1 HOUR)) AS hour_start
    FROM steps WHERE rise >= 0
), shares AS (
    SELECT ssno, hour_start,
           rise * (epoch_us(least(date, hour_start + INTERVAL 1 HOUR)) - epoch_us(greatest(since, hour_start)))
               / (epoch_us(date) - epoch_us(since)) AS used
    FROM hours WHERE least(date, hour_start + INTERVAL 1 HOUR) > greatest(since, hour_start)
)
SELECT city, hour_start, sum(used) AS active_cons, count(DISTINCT ssno) AS meters
FROM shares JOIN (SELECT DISTINCT ssno, city FROM firm_list) USING (ssno)
GROUP BY city, hour_start
