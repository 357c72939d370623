-- Readings whose facility code matches none of the meter's registry codes (DuckDB dialect).
WITH codes AS (
    SELECT ssno, coalesce(list_sort(list_distinct(list(facility_id) FILTER (WHERE facility_id IS NOT NULL))), []) AS registry_ids
    FROM firm_list WHERE ssno IS NOT NULL GROUP BY ssno
)
SELECT c.id, c.ssno, c.facility_id, codes.registry_ids
FROM consumptions c JOIN codes ON c.ssno = codes.ssno
WHERE c.facility_id IS NOT NULL AND NOT list_contains(codes.registry_ids, CAST(c.facility_id AS BIGINT))
