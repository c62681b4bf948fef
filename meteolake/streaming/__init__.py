"""Operators and sinks for the observation stream.

The operators are plain DataFrame functions, so the same code runs on a
streaming DataFrame (with state bounded by the event-time watermark) and on
a batch read of landed messages.
"""
