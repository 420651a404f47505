"""Social and marketplace ad spend reporting and allocation."""
