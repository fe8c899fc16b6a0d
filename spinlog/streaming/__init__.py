"""Structured Streaming over the listen topic.

Parsing and validity rules are Column expressions shared with batch reads of
the same messages, so a stream and a batch replay of one topic agree.
"""
