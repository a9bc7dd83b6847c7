SELECT topic, post_id, received_at, keywords FROM routed_posts
