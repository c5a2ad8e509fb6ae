"""Structured Streaming jobs over landed responses and delivered play events.

What a stream has to remember (events seen, counts so far) is kept in Spark's state store, so a
restart from the checkpoint neither loses nor repeats a row.
"""
