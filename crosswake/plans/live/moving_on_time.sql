SELECT * FROM on_time_reports WHERE mmsi IS NOT NULL AND on_earth(latitude, longitude) AND sog BETWEEN 1 AND 40
