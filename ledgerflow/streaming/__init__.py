"""Structured Streaming plumbing: sinks that keep tables current and query runs that can be
stopped, resumed from their checkpoint, or reset."""
