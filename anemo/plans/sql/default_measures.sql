-- The seven default measures of every reading, in order.
SELECT air_pressure, air_temp, avg_wind_direction, avg_wind_speed, max_wind_direction, max_wind_speed, relative_humidity FROM readings
