SELECT mmsi, sailed_km, count(partner) AS n_episodes, count(DISTINCT partner) AS n_partners,
    min(min_dist_km) AS min_dist_km, 100 * count(partner) / nullif(sailed_km, 0) AS episodes_per_100km
FROM (SELECT mmsi, sum(sailed_km) AS sailed_km FROM vessel_passages GROUP BY mmsi)
LEFT JOIN episode_sides USING (mmsi)
GROUP BY mmsi, sailed_km
