SELECT mmsi1, mmsi2, count(*) AS n_points,
    min(least(latitude, lat)) AS min_lat, max(greatest(latitude, lat)) AS max_lat,
    min(least(longitude, lon)) AS min_lon, max(greatest(longitude, lon)) AS max_lon,
    utc_label(collision_time) AS time_label,
    printf('Δ %.1f m', distance_km * 1000) AS distance_label,
    printf('%.5f°N  %.5f°E', lat::DECIMAL(18, 12)::DECIMAL(9, 5), lon::DECIMAL(18, 12)::DECIMAL(9, 5)) AS place_label
FROM event_trajectories
GROUP BY ALL
