"""Preparing text for training language models: cleaning, de-duplicating, scanning and packing documents."""
