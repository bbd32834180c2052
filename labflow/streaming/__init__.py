"""Structured Streaming versions of the reconciliation and the exports.

Sample rows arrive as a stream; projects, libraries, quote lines and the
registry are static tables. Progress lives in a checkpoint folder, so a
stopped query resumes where it left off, without losing or repeating work.
"""
from labflow.streaming.new_quotes import start_new_quotes_stream

__all__ = [ "start_new_quotes_stream"]
