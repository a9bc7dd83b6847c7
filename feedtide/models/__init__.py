"""Models trained on the feed: country prediction, hashtag forecasting and theme clustering."""
