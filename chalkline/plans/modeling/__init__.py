"""The modeling generation: the accountability file, four additional indicators and final grades."""
