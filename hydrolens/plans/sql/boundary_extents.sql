-- Bounding box of each district outline.
SELECT name, list_min(list_transform(ring, lambda p: p.lon)) AS min_lon, list_max(list_transform(ring, lambda p: p.lon)) AS max_lon,
       list_min(list_transform(ring, lambda p: p.lat)) AS min_lat, list_max(list_transform(ring, lambda p: p.lat)) AS max_lat
FROM district_boundaries
