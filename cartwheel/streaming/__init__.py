"""Structured Streaming jobs over the order topic and the click stream.

Rules are plain DataFrame functions that accept a static or a streaming
DataFrame, so the same code gives the stream result and its batch check.
"""
