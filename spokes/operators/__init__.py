"""General DataFrame operators used by the plans."""
