"""Structured Streaming jobs that keep campaign tables current between monthly runs."""
