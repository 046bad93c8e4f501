"""Streaming jobs that update stored tables as exports and result messages arrive."""
