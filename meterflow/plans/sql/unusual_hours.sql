-- Hours far from a meter's usual use at that weekday and hour of day (DuckDB dialect).
WITH latest AS (
    SELECT ssno, date, arg_max(active, id) AS value FROM consumptions
    WHERE ssno IS NOT NULL AND date IS NOT NULL AND active IS NOT NULL GROUP BY ssno, date
), beside AS (
    SELECT *, lag(value) OVER w AS before, lead(value) OVER w AS after
    FROM latest WINDOW w AS (PARTITION BY ssno ORDER BY date)
), steps AS (
    SELECT ssno, date, lag(date) OVER w AS since, value - lag(value) OVER w AS rise
    FROM beside WHERE NOT coalesce(before <= after AND (value < before OR value > after), false)
    WINDOW w AS (PARTITION BY ssno ORDER BY date)
), hours AS (
    SELECT *, unnest(generate_series(date_trunc('hour', since), date_trunc('hour', date), INTERVAL 1 HOUR)) AS hour_start
    FROM steps WHERE rise >= 0 AND date <= since + INTERVAL 2 HOUR
), shares AS (
    SELECT ssno, hour_start, rise / (epoch_us(date) - epoch_us(since)) AS rate,
           epoch_us(least(date, hour_start + INTERVAL 1 HOUR)) - epoch_us(greatest(since, hour_start)) AS covered
    FROM hours
), counted AS (
    SELECT ssno, hour_start, sum(rate * covered) AS used, dayofweek(hour_start) AS weekday, hour(hour_start) AS hour
    FROM shares WHERE covered > 0 GROUP BY ssno, hour_start HAVING sum(covered) = 3600000000
), usual AS (
    SELECT ssno, weekday, hour, median(used) AS usual FROM counted GROUP BY ssno, weekday, hour HAVING count(*) >= 5
), spread AS (
    SELECT ssno, weekday, hour, usual, median(abs(used - usual)) AS spread
    FROM counted JOIN usual USING (ssno, weekday, hour) GROUP BY ssno, weekday, hour, usual
)
SELECT ssno, hour_start, used AS active_cons, usual, spread
FROM counted JOIN spread USING (ssno, weekday, hour)
WHERE abs(used - usual) > 6 * spread AND abs(used - usual) > 0.1 * usual
