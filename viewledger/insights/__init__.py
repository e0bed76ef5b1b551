"""Analyses over the full history: growth, audience, catalog, rankings and tags."""
