WITH delivered AS (
    SELECT post_id, count(*) AS copies, min(arrival) AS first_received_at,
           first(text ORDER BY arrival DESC, text NULLS LAST) AS newest_text
    FROM flat_posts WHERE post_id IS NOT NULL GROUP BY post_id
), deleted AS (
    SELECT post_id, make_timestamp(epoch_us(min(received_at))) AS deleted_at FROM delete_notices GROUP BY post_id
)
SELECT post_id,
       CASE WHEN deleted_at IS NULL THEN 'live' WHEN copies IS NULL THEN 'unseen' ELSE 'deleted' END AS status,
       coalesce(copies, 0) AS deliveries, first_received_at, deleted_at,
       CASE WHEN deleted_at IS NULL THEN newest_text END AS text
FROM delivered FULL JOIN deleted USING (post_id)
