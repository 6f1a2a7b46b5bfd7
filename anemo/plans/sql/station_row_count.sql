-- Rows of station 92 before cleaning.
SELECT CAST(count(*) AS BIGINT) AS row_count FROM readings WHERE station_id = 92
