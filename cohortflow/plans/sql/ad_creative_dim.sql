SELECT ad_id,
       coalesce(creatives[1].title, 'Unspecified') AS title,
       coalesce(creatives[1].body, 'Unspecified') AS ad_copy
FROM ad_creatives
