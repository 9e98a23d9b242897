"""Structured Streaming pipelines over landed responses, sessions and BI loads."""
