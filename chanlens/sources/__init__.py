"""Readers and writers: sales exports, spend ledger, lookups and daily series."""
