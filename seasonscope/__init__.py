"""Spark jobs for a catalogue of seasonal anime listings.

The library reads landed listing pages of a paginated JSON API, checks them for
completeness, validates and quarantines bad deliveries, normalises the nested
records into fourteen catalogue tables, loads them incrementally without
duplicates, repairs failed partitions from a failure ledger, and reports on the
resulting catalogue. Everything is expressed with DataFrame operations so that
Catalyst plans it and the work is spread over the cluster.
"""

__all__ = ["config"]
