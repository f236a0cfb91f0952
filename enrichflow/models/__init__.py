"""Models for planning syncs and acting on their results."""
