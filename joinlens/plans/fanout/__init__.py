"""Payment reports: fanout."""
