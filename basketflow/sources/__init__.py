"""Readers for the purchase, line-stream and geolocation tables and for the
CSV landing area."""
