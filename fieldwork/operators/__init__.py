"""DataFrame -> DataFrame building blocks; none of them triggers an action."""
