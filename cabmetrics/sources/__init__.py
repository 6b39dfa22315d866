"""Readers: raw monthly trip files, CSV text exports, and the zone and payment lookups."""
