-- Monthly consumption at every level of place and owner, from the view corrected_monthly_consumption (DuckDB dialect).
WITH levels AS (
    SELECT c, d, f, u, concat_ws(',', CASE WHEN c THEN 'city' END, CASE WHEN d THEN 'district' END,
                                 CASE WHEN f THEN 'facility' END, CASE WHEN u THEN 'userId' END) AS level
    FROM (VALUES (true), (false)) a(c), (VALUES (true), (false)) b(d), (VALUES (true), (false)) e(f), (VALUES (true), (false)) g(u)
), places AS (
    SELECT DISTINCT level, ssno, CASE WHEN c THEN city END AS city, CASE WHEN d THEN district END AS district,
           CASE WHEN f THEN facility END AS facility, CASE WHEN u THEN userId END AS userId
    FROM firm_list, levels WHERE ssno IS NOT NULL
)
SELECT level, month, city, district, facility, userId, sum(active_cons) AS active_cons, sum(inductive_cons) AS inductive_cons,
       sum(capacitive_cons) AS capacitive_cons, count(*) AS meters, count(*) FILTER (WHERE penalized) AS penalized_meters
FROM corrected_monthly_consumption JOIN places USING (ssno)
GROUP BY level, month, city, district, facility, userId
