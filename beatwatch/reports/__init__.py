"""Reporting tables: published summaries, dashboard panels, rankings and trends."""
