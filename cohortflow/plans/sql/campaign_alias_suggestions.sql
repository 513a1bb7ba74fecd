-- DuckDB measures edit distance in bytes, so each pair is first respelled with one byte per character.
WITH unknown AS (
    SELECT campaign FROM app_events UNION SELECT campaign FROM stored_installs
    UNION SELECT campaign FROM stored_revenue UNION SELECT campaign FROM stored_spending
    EXCEPT SELECT unnest([raw_name, canonical_name]) FROM campaign_aliases
    EXCEPT SELECT unnest([NULL, 'Unspecified'])
), pairs AS (
    SELECT *, regexp_extract_all(lower(campaign), '(?s).') AS mine,
           regexp_extract_all(lower(suggestion), '(?s).') AS theirs, list_sort(list_distinct(mine || theirs)) AS letters
    FROM unknown JOIN (SELECT DISTINCT canonical_name AS suggestion FROM campaign_aliases)
        ON abs(length(lower(campaign)) - length(lower(suggestion))) <= 3
), near AS (
    SELECT campaign, suggestion,
           levenshtein(coalesce(array_to_string([chr(list_position(letters, c)) FOR c IN mine], ''), ''),
                       coalesce(array_to_string([chr(list_position(letters, c)) FOR c IN theirs], ''), '')) AS distance
    FROM pairs
)
SELECT campaign, row_number() OVER (PARTITION BY campaign ORDER BY distance, suggestion)::INT AS position,
       suggestion, distance::INT AS distance
FROM unknown LEFT JOIN (FROM near WHERE distance <= 3) USING (campaign)
QUALIFY position <= 3
