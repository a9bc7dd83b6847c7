SELECT post_id, arrival AS received_at, text FROM flat_posts WHERE on_keyword
