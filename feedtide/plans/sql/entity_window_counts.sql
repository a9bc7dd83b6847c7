SELECT window_start, entity_kind, entity, count(*) AS num
FROM (
    SELECT window_start, 'mention' AS entity_kind, unnest(mentioned_ids)::VARCHAR AS entity FROM windowed_posts
    UNION ALL SELECT window_start, 'host', lower(regexp_extract(unnest(urls), '://([^/?#]*)', 1)) FROM windowed_posts
    UNION ALL SELECT window_start, 'media', unnest(media_types) FROM windowed_posts
    UNION ALL SELECT window_start, 'symbol', unnest(symbols) FROM windowed_posts
)
WHERE entity <> ''
GROUP BY ALL
