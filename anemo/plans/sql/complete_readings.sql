-- Readings with no null in any column and no NaN in any floating column.
SELECT * FROM readings WHERE obs_id IS NOT NULL AND station_id IS NOT NULL AND obs_ts IS NOT NULL AND air_pressure IS NOT NULL AND NOT isnan(air_pressure) AND air_temp IS NOT NULL AND NOT isnan(air_temp) AND avg_wind_direction IS NOT NULL AND avg_wind_speed IS NOT NULL AND NOT isnan(avg_wind_speed) AND max_wind_direction IS NOT NULL AND max_wind_speed IS NOT NULL AND NOT isnan(max_wind_speed) AND min_wind_direction IS NOT NULL AND min_wind_speed IS NOT NULL AND NOT isnan(min_wind_speed) AND rain_accumulation IS NOT NULL AND NOT isnan(rain_accumulation) AND rain_duration IS NOT NULL AND NOT isnan(rain_duration) AND relative_humidity IS NOT NULL AND NOT isnan(relative_humidity) AND ingested_at IS NOT NULL
