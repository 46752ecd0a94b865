"""Metrics for the city dashboard pages: profile, headline total, category breakdown and city comparison."""
