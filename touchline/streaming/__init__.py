"""Structured Streaming jobs: the live archive and the live statistics over the event topic."""
