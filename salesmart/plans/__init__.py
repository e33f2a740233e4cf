"""Scheduled jobs that read sources, apply operators and update stored tables."""
