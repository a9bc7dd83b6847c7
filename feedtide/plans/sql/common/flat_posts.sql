-- The stored posts with flat columns. All timestamps are in UTC.
SELECT post_id, created_at, text, retweet, in_reply_to_status_id,
       CASE WHEN created_at BETWEEN 0 AND 4102444799999 THEN epoch_ms(created_at // 1000 * 1000) END AS event_time,
       make_timestamp(epoch_us(received_at)) AS arrival,
       date_trunc('hour', arrival) AS delivery,
       author.Id AS author_id, author.Location AS location,
       author.ScreenName AS screen_name, author.FollowersCount AS followers,
       [entity.Text FOR entity IN hashtag_entities] AS hashtags,
       [entity.Id FOR entity IN user_mention_entities] AS mentioned_ids,
       [entity.ExpandedURL FOR entity IN url_entities] AS urls,
       [entity.Type FOR entity IN media_entities] AS media_types,
       symbol_entities AS symbols,
       regexp_matches(lower(replace(text, chr(65039), ' ')),
                      '(^|[^\pL\pM\pN_])ukraine($|[^\pL\pM\pN_])') AS on_keyword
FROM posts
