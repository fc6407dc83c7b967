"""Structured Streaming jobs and their idempotent keyed sink."""
