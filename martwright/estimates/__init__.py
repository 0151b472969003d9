"""Approximate aggregates using mergeable sketches: one pass, fixed memory and no key shuffle."""
