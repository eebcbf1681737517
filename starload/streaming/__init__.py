"""Structured Streaming jobs: continuous fact loads and stateful reports."""

__all__ = [
]
