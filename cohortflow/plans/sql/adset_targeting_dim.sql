SELECT adset_id, targeting.age_min AS age_min, targeting.age_max AS age_max,
       CASE targeting.genders[1] WHEN 1 THEN 'M' WHEN 2 THEN 'F'
            ELSE coalesce(targeting.genders[1]::VARCHAR, 'All') END AS gender,
       targeting.user_os[1] AS user_os,
       targeting.app_install_state AS app_install_state,
       CASE targeting.app_install_state WHEN 'installed' THEN 'Remarketing' WHEN 'not_installed' THEN 'UA'
           END AS marketing_type,
       coalesce(promoted_object.custom_event_type, 'Unspecified') AS event_type,
       CASE WHEN promoted_object.object_store_url LIKE '%google%' THEN 'Android'
            WHEN promoted_object.object_store_url LIKE '%itunes%' THEN 'iOS' END AS platform,
       CASE WHEN targeting.publisher_platforms IS NOT NULL
            THEN coalesce(array_to_string(targeting.publisher_platforms, '-'), '') END AS placement,
       CASE promoted_object.application_id WHEN '5001' THEN 'Tilvo' WHEN '5002' THEN 'Gemra' WHEN '5003' THEN 'Fernix'
           END AS app
FROM adsets
