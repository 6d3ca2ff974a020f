SELECT DISTINCT mmsi, reported_at, latitude, longitude, sog, cog FROM on_time_reports WHERE mmsi IS NOT NULL
