"""Statistical models fitted to incidents and zone counts."""
