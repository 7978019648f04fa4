"""Preparing text for training language models: deduplication, cleaning, scans, sharding and tokens.

Every operator takes a DataFrame and the names of its id and text columns, and returns a
DataFrame.  `queries` applies each of them to a folder of tables.
"""
