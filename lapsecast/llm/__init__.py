"""Text corpus preparation for language models: filtering, deduplication, scanning, tokenization and sharding."""
