"""Batch jobs that wire sources, operators and sinks together. Paths are passed as arguments."""
