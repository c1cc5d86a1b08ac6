"""Corpus operators: cleaning, deduplicating, scoring, mixing and sharding text collections."""
