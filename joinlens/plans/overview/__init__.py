"""Payment reports: overview."""
