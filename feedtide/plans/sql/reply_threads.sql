WITH RECURSIVE targets AS (
    SELECT post_id, min(in_reply_to_status_id) AS target FROM posts WHERE post_id IS NOT NULL GROUP BY post_id
), replies AS (
    SELECT * FROM targets WHERE target < post_id AND target IN (SELECT post_id FROM targets)
), placed AS (
    SELECT post_id, post_id AS root_id, 0::BIGINT AS depth FROM targets ANTI JOIN replies USING (post_id)
    UNION ALL
    SELECT replies.post_id, root_id, depth + 1 FROM placed JOIN replies ON target = placed.post_id
)
SELECT *, count(*) OVER (PARTITION BY root_id) AS thread_size FROM placed
