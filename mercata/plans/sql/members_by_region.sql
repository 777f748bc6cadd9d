-- target: reports.members_by_region
-- mode: replace
-- Members per region and level on D-1, with the region text trimmed.
SELECT coalesce(nullif(trim(user_area), ''), 'unknown') AS region, level, count(*) AS members
FROM (SELECT DISTINCT * FROM {members} WHERE dt = date_sub(:as_of, 1))
GROUP BY 1, 2
