-- All readings of station 92, unchanged.
SELECT * FROM readings WHERE station_id = 92
