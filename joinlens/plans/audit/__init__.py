"""Payment reports: audit."""
