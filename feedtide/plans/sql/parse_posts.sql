SELECT partition_no, record_offset, post_id, event_time AS created_at,
       body ->> '$.Text' AS text, body ->> '$.Lang' AS lang,
       CASE (body -> '$.Retweet')::VARCHAR WHEN 'true' THEN true WHEN 'false' THEN false END AS retweet,
       body ->> '$.Place' AS place, author_id, location, hashtags
FROM topic_posts
