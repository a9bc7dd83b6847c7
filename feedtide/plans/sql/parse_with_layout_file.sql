SELECT partition_no, record_offset, post_id,
       TRY_CAST(regexp_extract((body -> '$.EditCount')::VARCHAR, '^-?\d+$') AS BIGINT) AS edit_count,
       body ->> '$.Place.Name' AS place_name,
       TRY_CAST(regexp_extract((body -> '$.GeoLocation.Latitude')::VARCHAR, '^-?\d.*') AS DOUBLE) AS latitude,
       TRY_CAST(regexp_extract((body -> '$.GeoLocation.Longitude')::VARCHAR, '^-?\d.*') AS DOUBLE) AS longitude,
       body ->> '$.User.Badge.Kind' AS badge_kind
FROM topic_posts
