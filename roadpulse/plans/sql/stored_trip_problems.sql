-- Stored trip rows that cannot be a trip result, with the first problem found.
SELECT taxi_id, problem FROM (
  SELECT taxi_id,
         CASE WHEN trip_distance IS NULL THEN 'null_distance'
              WHEN isnan(trip_distance) OR isinf(trip_distance) OR trip_distance < 0 THEN 'bad_distance'
              WHEN average_speed IS NOT NULL AND (isnan(average_speed) OR isinf(average_speed)) THEN 'non_finite_speed'
         END AS problem
  FROM stored_trips
) WHERE problem IS NOT NULL
