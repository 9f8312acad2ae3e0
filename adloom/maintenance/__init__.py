"""Maintenance jobs that keep saved tables up to date. Each is safe to rerun if interrupted."""
