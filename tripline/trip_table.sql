-- The trip table the load builds, stated in DuckDB SQL over the raw tables
-- (yellow_trips, yellow_trips_2009, yellow_trips_2010, zone_lookup, zone_shapes,
-- trip_files registered as views). {e}, {n}, {af}, {rho0}, {fe}, {unit}, {lon0}
-- are the projection constants; {tol} the edge tolerance in degrees.
WITH
accepted AS (
  SELECT path, min(delivered_at) AS inserted_at
  FROM trip_files
  WHERE regexp_matches(path, '(^|/)(Pre2011|Post2011)/[^/]*_[0-9]{{4}}-(0[1-9]|1[0-2])\.parquet$')
    AND (regexp_extract(path, '([^/]+)/[^/]+$', 1) = 'Post2011'
         OR regexp_extract(path, '_([0-9]{{4}})-[0-9]{{2}}\.parquet$', 1) IN ('2009', '2010'))
  GROUP BY path),
flat AS (
  SELECT OBJECTID, LocationID,
         regexp_replace(regexp_replace(regexp_replace(regexp_replace(
           regexp_replace(trim(wkt), '\s+', ' ', 'g'), '^[A-Za-z]+ *', ''),
           '\)\s*\)\s*,\s*\(\s*\(', '|', 'g'), '\)\s*,\s*\(', '#', 'g'), '[()]', '', 'g') AS body
  FROM zone_shapes
  WHERE LocationID IN (SELECT LocationID FROM zone_lookup WHERE service_zone = 'Yellow Zone')),
parts AS (
  SELECT OBJECTID, LocationID, unnest(string_split(body, '|')) AS part_text,
         generate_subscripts(string_split(body, '|'), 1) AS part
  FROM flat),
rings AS (
  SELECT OBJECTID, LocationID, part, unnest(string_split(part_text, '#')) AS ring_text,
         generate_subscripts(string_split(part_text, '#'), 1) AS ring
  FROM parts),
verts AS (
  SELECT OBJECTID, LocationID, part, ring, unnest(string_split(ring_text, ',')) AS pt,
         generate_subscripts(string_split(ring_text, ','), 1) AS vertex
  FROM rings),
xy AS (
  SELECT OBJECTID, LocationID, part, ring, vertex,
         (CAST(string_split(trim(pt), ' ')[1] AS DOUBLE) - {fe}) * {unit} AS xm,
         {rho0} - CAST(string_split(trim(pt), ' ')[2] AS DOUBLE) * {unit} AS dy
  FROM verts),
polar AS (
  SELECT *, degrees(atan2(xm, dy) / {n}) + {lon0} AS lon,
         pow(sqrt(xm * xm + dy * dy) / {af}, 1.0 / {n}) AS t
  FROM xy),
lat0 AS (SELECT *, pi() / 2 - 2 * atan(t) AS phi FROM polar),
lat1 AS (SELECT * REPLACE (pi() / 2 - 2 * atan(t * pow((1 - {e} * sin(phi)) / (1 + {e} * sin(phi)), {e} / 2)) AS phi) FROM lat0),
lat2 AS (SELECT * REPLACE (pi() / 2 - 2 * atan(t * pow((1 - {e} * sin(phi)) / (1 + {e} * sin(phi)), {e} / 2)) AS phi) FROM lat1),
lat3 AS (SELECT * REPLACE (pi() / 2 - 2 * atan(t * pow((1 - {e} * sin(phi)) / (1 + {e} * sin(phi)), {e} / 2)) AS phi) FROM lat2),
lat4 AS (SELECT * REPLACE (pi() / 2 - 2 * atan(t * pow((1 - {e} * sin(phi)) / (1 + {e} * sin(phi)), {e} / 2)) AS phi) FROM lat3),
lat5 AS (SELECT * REPLACE (pi() / 2 - 2 * atan(t * pow((1 - {e} * sin(phi)) / (1 + {e} * sin(phi)), {e} / 2)) AS phi) FROM lat4),
lat6 AS (SELECT * REPLACE (pi() / 2 - 2 * atan(t * pow((1 - {e} * sin(phi)) / (1 + {e} * sin(phi)), {e} / 2)) AS phi) FROM lat5),
deg AS (SELECT OBJECTID, LocationID, part, ring, vertex, lon, degrees(phi) AS lat FROM lat6),
edges AS (
  SELECT OBJECTID, LocationID, part, lon AS x1, lat AS y1,
         coalesce(lead(lon) OVER w, first_value(lon) OVER w) AS x2,
         coalesce(lead(lat) OVER w, first_value(lat) OVER w) AS y2
  FROM deg WINDOW w AS (PARTITION BY OBJECTID, part, ring ORDER BY vertex
                        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)),
boxes AS (
  SELECT OBJECTID, LocationID, min(lon) AS x0, max(lon) AS x1, min(lat) AS y0, max(lat) AS y1
  FROM deg GROUP BY OBJECTID, LocationID),
raw_coord AS (
  SELECT Trip_Distance AS d, Fare_Amt AS f, Passenger_Count AS p, Trip_Pickup_DateTime AS pt,
         Trip_Dropoff_DateTime AS dt, Start_Lon AS px, Start_Lat AS py, End_Lon AS qx, End_Lat AS qy,
         source_file FROM yellow_trips_2009
  UNION ALL
  SELECT trip_distance, fare_amount, passenger_count, pickup_datetime, dropoff_datetime,
         pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude, source_file
  FROM yellow_trips_2010),
coord AS (
  SELECT row_number() OVER () AS rid, *,
         CASE WHEN regexp_full_match(pt, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
              THEN try_strptime(pt, '%Y-%m-%d %H:%M:%S') END AS pickup_ts,
         CASE WHEN regexp_full_match(dt, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
              THEN try_strptime(dt, '%Y-%m-%d %H:%M:%S') END AS dropoff_ts
  FROM raw_coord WHERE source_file IN (SELECT path FROM accepted)),
windowed AS (
  SELECT * FROM coord
  WHERE pickup_ts BETWEEN TIMESTAMP '2009-01-01 00:00:00' AND TIMESTAMP '2023-03-31 00:00:00'),
ends AS (
  SELECT rid, 'pu' AS side, px AS x, py AS y FROM windowed
  UNION ALL SELECT rid, 'do', qx, qy FROM windowed),
cand AS (
  SELECT e.rid, e.side, e.x, e.y, b.OBJECTID, b.LocationID
  FROM ends e JOIN boxes b
    ON e.x BETWEEN b.x0 - {tol} AND b.x1 + {tol} AND e.y BETWEEN b.y0 - {tol} AND b.y1 + {tol}
  WHERE NOT isnan(e.x) AND NOT isnan(e.y)),
tests AS (
  SELECT c.rid, c.side, c.OBJECTID, c.LocationID, g.part,
         bool_or(c.x BETWEEN least(g.x1, g.x2) - {tol} AND greatest(g.x1, g.x2) + {tol}
                 AND c.y BETWEEN least(g.y1, g.y2) - {tol} AND greatest(g.y1, g.y2) + {tol}
                 AND abs((g.x2 - g.x1) * (c.y - g.y1) - (g.y2 - g.y1) * (c.x - g.x1))
                     <= {tol} * sqrt((g.x2 - g.x1) * (g.x2 - g.x1) + (g.y2 - g.y1) * (g.y2 - g.y1))) AS on_edge,
         sum(CASE WHEN (g.y1 > c.y) <> (g.y2 > c.y)
                   AND c.x < g.x1 + (c.y - g.y1) * (g.x2 - g.x1) / (g.y2 - g.y1) THEN 1 ELSE 0 END) AS crossings
  FROM cand c JOIN edges g ON g.OBJECTID = c.OBJECTID
  GROUP BY c.rid, c.side, c.OBJECTID, c.LocationID, g.part),
matches AS (
  SELECT rid, side, OBJECTID, LocationID FROM tests
  GROUP BY rid, side, OBJECTID, LocationID
  HAVING bool_or(on_edge) OR bool_or(crossings % 2 = 1)),
coord_trips AS (
  SELECT CASE WHEN isnan(w.d) THEN NULL ELSE w.d END AS trip_distance,
         CASE WHEN isnan(w.f) THEN NULL ELSE w.f END AS fare_amount,
         CAST(w.p AS INTEGER) AS passenger_count,
         CAST(a.LocationID AS INTEGER) AS PULocationID, CAST(b.LocationID AS INTEGER) AS DOLocationID,
         w.pickup_ts AS pickup_datetime, w.dropoff_ts AS dropoff_datetime, w.source_file
  FROM windowed w JOIN matches a ON a.rid = w.rid AND a.side = 'pu'
                  JOIN matches b ON b.rid = w.rid AND b.side = 'do'),
modern_trips AS (
  SELECT CASE WHEN isnan(trip_distance) THEN NULL ELSE trip_distance END AS trip_distance,
         CASE WHEN isnan(fare_amount) THEN NULL ELSE fare_amount END AS fare_amount,
         CASE WHEN isnan(passenger_count) THEN NULL ELSE CAST(trunc(passenger_count) AS INTEGER) END AS passenger_count,
         CAST(PULocationID AS INTEGER) AS PULocationID, CAST(DOLocationID AS INTEGER) AS DOLocationID,
         date_trunc('second', tpep_pickup_datetime) AS pickup_datetime,
         date_trunc('second', tpep_dropoff_datetime) AS dropoff_datetime, source_file
  FROM yellow_trips
  WHERE PULocationID IS NOT NULL AND DOLocationID IS NOT NULL AND PULocationID <= 263 AND DOLocationID <= 263
    AND tpep_pickup_datetime BETWEEN TIMESTAMP '2009-01-01 00:00:00' AND TIMESTAMP '2023-03-31 00:00:00'
    AND source_file IN (SELECT path FROM accepted)),
normalized AS (
  SELECT *, regexp_extract(source_file, '([0-9]{{4}}-[0-9]{{2}})\.[A-Za-z]+$', 1) AS source_month
  FROM (SELECT * FROM modern_trips UNION ALL SELECT * FROM coord_trips)),
complete AS (
  SELECT * FROM normalized
  WHERE passenger_count IS NOT NULL AND pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL),
trip AS (
  SELECT c.trip_distance, c.fare_amount, c.passenger_count, c.PULocationID, c.DOLocationID,
         c.pickup_datetime, c.dropoff_datetime, c.source_month, a.inserted_at, c.source_file
  FROM complete c JOIN accepted a ON a.path = c.source_file
  WHERE c.PULocationID IN (SELECT LocationID FROM zone_lookup)
    AND c.DOLocationID IN (SELECT LocationID FROM zone_lookup))
