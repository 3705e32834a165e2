"""Streaming jobs that keep published tables up to date as input files arrive.

Each converges to the same result as its batch counterpart, regardless of arrival order, micro-batch boundaries and
restarts. Late events are never dropped, so none of them uses a watermark.
"""
