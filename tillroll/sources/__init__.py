"""Readers and writers for delimited files, date-partitioned zones, snapshot tables and databases."""
