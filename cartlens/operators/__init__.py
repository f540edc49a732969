"""Reusable DataFrame operators: top-k, address-in-block join, runs, ranges, sketches."""
