"""Models trained on exposures and conversions."""
