"""Payment reports: reports."""
