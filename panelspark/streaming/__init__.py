"""Structured Streaming jobs over arriving holdings rows.

All jobs read the history with the file source and write through ``foreachBatch`` or the file
sink. Progress lives in the query's checkpoint folder; every batch writes into partitions keyed
by its batch id (or replaces whole years), so replaying an uncommitted batch after a restart
rewrites the same output instead of adding to it.
"""
