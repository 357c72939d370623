-- Registry with renumbered owner ids (DuckDB dialect).
SELECT f.service_point_number, f.ssno, f.city, f.district, f.facility, f.meter_id,
       CAST(coalesce(o.new_id, f.userId) AS INTEGER) AS userId, f.facility_id, f.adress_id, f.os_username
FROM firm_list f LEFT JOIN (SELECT old_id, new_id FROM owner_changes WHERE new_id IS NOT NULL) o ON f.userId = o.old_id
