"""Preparation of web-scale text for language-model training: filtering, deduplication, extraction, tokens."""
