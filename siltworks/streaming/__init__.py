"""Structured Streaming over bronze. Each run processes the data ingested since the previous run, then stops.

Streams have no watermark: changes are applied however late they arrive, so the stored tables serve as the state.
"""
