"""Incremental jobs on Structured Streaming.

Every stream keeps its progress in a checkpoint folder and runs with
``trigger(availableNow=True)``: one run consumes what is new and stops, so the
same job serves a schedule and an on-demand refresh. Sinks are idempotent
(an anti join against what the target already holds, or a state table
rewritten whole), so a batch replayed after a failure changes nothing.
"""
