SELECT zoom, least(floor(2 ** zoom * (longitude + 180) / 360), 2 ** zoom - 1)::INT AS tile_x,
    floor(2 ** zoom * if(latitude = 0, 1, 1 - ln(tan(pi() / 4 + radians(latitude) / 2)) / pi()) / 2)::INT AS tile_y,
    count(*) AS n_fixes, count(DISTINCT mmsi) AS n_vessels
FROM (SELECT *, unnest([6, 10, 14]) AS zoom FROM fixes WHERE abs(latitude) <= 85.05)
GROUP BY ALL
