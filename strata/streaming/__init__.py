"""Structured Streaming jobs that keep the warehouse's tables current as log lines land."""
