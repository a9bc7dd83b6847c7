"""Jobs that read sources and keep tables up to date."""
