"""Structured Streaming jobs that update tables as source batches arrive, instead of once per load.

Late data is always accepted, so there are no watermarks. Results do not depend on arrival order
or micro-batch boundaries.
"""
