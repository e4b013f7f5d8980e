"""Structured Streaming jobs that keep a store and its reports up to date."""
