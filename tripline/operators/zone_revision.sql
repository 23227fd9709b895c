-- How trip ends would move between zones if the revised outlines replaced the current ones.
-- zone_cells lists, for every grid cell, the outlines of both maps that reach into it, so one
-- lookup per point serves both. An end on a border belongs to every zone there.
WITH ends AS (
  SELECT 'pickup' AS trip_end, Start_Lon AS lon, Start_Lat AS lat FROM yellow_trips_2009
  UNION ALL SELECT 'dropoff', End_Lon, End_Lat FROM yellow_trips_2009
  UNION ALL SELECT 'pickup', pickup_longitude, pickup_latitude FROM yellow_trips_2010
  UNION ALL SELECT 'dropoff', dropoff_longitude, dropoff_latitude FROM yellow_trips_2010),
points AS (
  SELECT trip_end, st_point(lon, lat) AS point,
         CASE WHEN NOT isnan(lon) THEN floor(lon / {cell}) END AS cx,
         CASE WHEN NOT isnan(lat) THEN floor(lat / {cell}) END AS cy
  FROM ends),
matched AS (
  SELECT trip_end, st_zones_at(current, point) AS ids, st_zones_at(revised, point) AS revised_ids
  FROM points LEFT JOIN zone_cells USING (cx, cy))
SELECT trip_end, LocationID, revised_LocationID, count(*) AS num_trips
FROM matched
LATERAL VIEW OUTER explode(ids) AS LocationID
LATERAL VIEW OUTER explode(revised_ids) AS revised_LocationID
GROUP BY trip_end, LocationID, revised_LocationID
