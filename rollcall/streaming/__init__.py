"""Streaming monitors that update tables and alerts from the change feed and file deliveries."""
