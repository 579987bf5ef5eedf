"""Readers and writers: the live and archive tiers, Avro wire files, JSON lines and topic folders."""
