"""Readers and writers for raw deliveries, stored tables and catalog objects."""
