"""Incrementally update tables with Structured Streaming as export files arrive."""
