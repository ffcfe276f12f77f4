"""Readers for the archive, the catalogue, provider frames and the event topic."""
