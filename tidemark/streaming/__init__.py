"""Structured Streaming folds of the change logs into latest state and the GMV series."""
