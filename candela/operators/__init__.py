"""DataFrame-to-DataFrame operators over bar tables."""
