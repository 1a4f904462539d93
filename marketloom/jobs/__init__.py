"""Scheduled batch jobs that compose operators and publish the results. All jobs are safe to rerun."""
