"""Reusable DataFrame operators: bar resampling, insert-new, trailing windows."""
