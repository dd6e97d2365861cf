"""Operators for preparing large text corpora: cleaning, deduplication, mixing and encoding."""
