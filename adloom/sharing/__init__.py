"""Data shares, grants and recipient entitlements."""
