SELECT hashtag_a, hashtag_b, num, num / either AS jaccard FROM shared_hashtags
