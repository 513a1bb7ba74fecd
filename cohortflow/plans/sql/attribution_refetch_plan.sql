-- uses: timed_log
WITH RECURSIVE ranges AS (
    SELECT unnest([5000, 50]) AS row_limit, *, slice_start AS range_start, slice_start + INTERVAL 12 HOUR AS range_end
    FROM (
        SELECT record_type, publisher_name AS ad_network, time_bucket(INTERVAL 12 HOUR, happened) AS slice_start,
               list(happened) AS moments
        FROM timed_log
        WHERE record_type IN ('install', 'event') AND happened IS NOT NULL
          AND publisher_name IN ('VidMoth', 'Adlark', 'Tapwren', 'Zestmob', 'Brightwisp')
        GROUP BY ALL
    )
    UNION ALL
    SELECT row_limit, record_type, ad_network, slice_start, [m FOR m IN moments IF m >= low AND m < high], low, high
    FROM (
        SELECT *, unnest([range_start, middle]) AS low, unnest([middle, range_end]) AS high
        FROM (SELECT *, range_start + to_seconds(date_diff('second', range_start, range_end) // 2) AS middle
              FROM ranges)
        WHERE len(moments) >= row_limit AND middle > range_start
    )
)
SELECT * EXCLUDE (moments), len(moments) AS row_count, row_count >= row_limit AS unsplittable
FROM ranges WHERE len(moments) < row_limit OR range_end = range_start + INTERVAL 1 SECOND
