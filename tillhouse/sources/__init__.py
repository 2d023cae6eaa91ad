"""Readers and writers for exports, change feeds, text extracts and the warehouse."""
