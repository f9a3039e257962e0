"""Structured Streaming jobs: loading CSV files as they arrive in an incoming folder."""

from civicflow.streaming.file_stream import FileStreamLoad, start_file_stream

__all__ = ["FileStreamLoad", "start_file_stream"]
