"""Brand mention extraction and sentiment analysis for forum posts."""
