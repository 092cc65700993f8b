"""Reports, batch runs and runnable jobs over lake tables."""
