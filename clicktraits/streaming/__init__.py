"""Structured Streaming jobs that incrementally update a table as click files arrive.

Clicks can arrive out of order and arbitrarily late, so no job uses a watermark. Each job stores its checkpoint next to
its output table, and processes every click exactly once across restarts in the same directory.
"""
