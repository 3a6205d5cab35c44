"""Structured Streaming jobs that update tables incrementally as pages, counts and roads arrive.

Rows may be late, duplicated or out of order, and a revision can be years late, so no job uses a watermark.
Every job can be stopped at any point and restarted on the same target.
"""
