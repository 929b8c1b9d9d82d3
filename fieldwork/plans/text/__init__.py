"""Text corpus jobs."""
