"""Streaming jobs that update results incrementally as data arrives.

Corrections can arrive months late and must still be applied, so only `closed_weeks` sets a
watermark. The other jobs bound their state by school year instead: each year has its own feed and
state directory.
"""
