-- The topic's records, parsed. A number or flag written as a JSON string keeps its quotes and fails the cast.
SELECT partition_no, record_offset, received_at, payload, body,
       TRY_CAST(regexp_extract((body -> '$.Id')::VARCHAR, '^-?\d+$') AS BIGINT) AS post_id,
       TRY_CAST(regexp_extract((body -> '$.CreatedAt')::VARCHAR, '^-?\d+$') AS BIGINT) AS millis,
       TRY_CAST(regexp_extract((body -> '$.User.Id')::VARCHAR, '^-?\d+$') AS BIGINT) AS author_id,
       CASE WHEN millis BETWEEN 0 AND 4102444799999 THEN epoch_ms(millis // 1000 * 1000) END AS event_time,
       body ->> '$.User.Location' AS location,
       CASE WHEN json_type(body, '$.HashtagEntities') = 'ARRAY'
            THEN [json_extract_string(entity, '$.Text') FOR entity IN json_extract(body, '$.HashtagEntities[*]')]
       END AS hashtags
FROM topic_objects
