"""Structured Streaming jobs: the live offer job and stateful offer policies."""
