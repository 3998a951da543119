"""Structured Streaming versions of the lake's jobs, which process files as they arrive."""
