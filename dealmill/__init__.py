"""Spark jobs that turn deal feeds and shopper activity into a catalogue, trends and alerts."""

__version__ = "0.1.0"
