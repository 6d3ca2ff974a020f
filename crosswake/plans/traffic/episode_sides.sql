SELECT *, unnest([mmsi1, mmsi2]) AS mmsi, unnest([mmsi2, mmsi1]) AS partner FROM encounter_episodes
