WITH archived AS (
    SELECT DISTINCT ON (mmsi, reported_at) mmsi, reported_at, struct_pack(latitude, longitude, sog, cog) AS held
    FROM position_reports
    WHERE mmsi IS NOT NULL AND reported_at IS NOT NULL AND on_earth(latitude, longitude)
    ORDER BY latitude, longitude, sog NULLS LAST, cog NULLS LAST
), delivered AS (
    SELECT DISTINCT ON (mmsi, reported_at) mmsi, reported_at, struct_pack(latitude, longitude, sog, cog) AS offered
    FROM load_position_files
    WHERE mmsi IS NOT NULL AND reported_at IS NOT NULL AND on_earth(latitude, longitude)
    ORDER BY file_name DESC, latitude, longitude, sog NULLS LAST, cog NULLS LAST
)
SELECT mmsi, reported_at, unnest(coalesce(offered, held)),
    CASE WHEN held IS NULL THEN 'inserted'
        WHEN offered IS NOT NULL AND offered IS DISTINCT FROM held THEN 'updated'
        ELSE 'unchanged' END AS merge_action
FROM archived
FULL JOIN delivered USING (mmsi, reported_at)
