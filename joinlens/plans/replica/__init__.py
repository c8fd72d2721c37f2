"""Payment reports: replica."""
