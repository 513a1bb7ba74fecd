WITH RECURSIVE holders AS (
    SELECT DISTINCT mat_id, lower(id) AS id
    FROM (SELECT mat_id, unnest([ios_ifa, google_aid]) AS id FROM attribution_log)
    WHERE mat_id IS NOT NULL AND regexp_matches(id, '[^0-]')
), reached AS (
    SELECT DISTINCT mat_id, mat_id AS other FROM attribution_log WHERE mat_id IS NOT NULL
    UNION
    SELECT reached.mat_id, there.mat_id
    FROM reached JOIN holders here ON here.mat_id = reached.other JOIN holders there ON there.id = here.id
)
SELECT reached.mat_id, min(other) AS cluster_id, count(DISTINCT other) AS cluster_size,
       count(DISTINCT publisher_name) AS networks
FROM reached JOIN attribution_log ON attribution_log.mat_id = other GROUP BY 1
