"""Weather archive jobs."""
