"""Sinks for temporary scratch tables and persistent published tables."""
