"""Read-only reports over request logs, release history and CI activity."""
