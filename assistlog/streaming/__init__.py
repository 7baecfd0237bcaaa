"""The archive and labelling jobs as Structured Streaming queries over new log files."""

from assistlog.streaming.jobs import read_log_stream, stream_archive, stream_classify

__all__ = ["read_log_stream", "stream_archive", "stream_classify"]
