"""Composite jobs: the runnable entry points and the multi-day backfill."""
