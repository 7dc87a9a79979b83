"""Structured Streaming jobs that keep tables current as feeds land."""
