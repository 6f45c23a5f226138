"""Statistical models fitted to request logs and release history."""
