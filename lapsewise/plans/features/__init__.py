"""Point-in-time features and their audits."""
