"""Relational building blocks: the geolocation range join and top-k rankings."""
