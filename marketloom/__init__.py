"""Spark jobs for a marketplace: catalog publishing, moderation, search, recommendations, archives and alerts."""
