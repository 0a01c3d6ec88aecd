"""Query plans: feature tables per event domain, data quality and rule use."""
