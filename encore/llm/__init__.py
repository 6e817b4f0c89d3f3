"""Corpus preparation for language-model training: filter, deduplicate, count, encode, pack and shard documents."""
