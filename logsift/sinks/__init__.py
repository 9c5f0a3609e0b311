"""Sinks: message tables, event stores, text exports and quarantines."""
