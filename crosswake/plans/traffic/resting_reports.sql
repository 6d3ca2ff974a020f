SELECT * FROM position_reports WHERE sog >= 0 AND sog < 1
