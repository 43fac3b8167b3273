"""Readers and writers: input tables, provider payloads, CSV files, the price store and report files."""
