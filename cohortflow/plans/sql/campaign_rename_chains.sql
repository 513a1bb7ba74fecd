WITH RECURSIVE rules AS (
    SELECT raw_name, arg_max(canonical_name, alias_id) AS next_name
    FROM campaign_aliases WHERE platform IS NULL AND network IS NULL GROUP BY raw_name
), walks AS (
    SELECT raw_name, [raw_name] AS path, false AS in_loop FROM rules
    UNION ALL
    SELECT walks.raw_name, list_append(path, next_name), list_contains(path, next_name)
    FROM walks JOIN rules ON rules.raw_name = path[-1] WHERE next_name <> rules.raw_name AND NOT in_loop
)
SELECT raw_name, CASE WHEN NOT in_loop THEN path[-1] END AS final_name,
       CASE WHEN NOT in_loop THEN len(path) - 1 END::INT AS hops, in_loop
FROM walks QUALIFY len(path) = max(len(path)) OVER (PARTITION BY raw_name)
