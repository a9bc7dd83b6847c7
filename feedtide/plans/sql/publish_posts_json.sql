SELECT post_id, created_at, text, place, author.Id AS author_id, author.Location AS location,
       [entity.Text FOR entity IN hashtag_entities] AS hashtags,
       list_max([list_max([video.Bitrate FOR video IN media.VideoVariants]) FOR media IN media_entities]) AS max_bitrate
FROM posts
