"""Revenue at risk, review queues and dashboard extracts."""
