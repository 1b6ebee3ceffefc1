"""Business logic for filings, as DataFrame transformations. Nothing here writes to a table.

Arguments named ``sub``, ``num`` and ``pre`` are the raw, all-string tables of filings, reported
numbers and their placements on statements. Some functions eagerly run small Spark jobs when
called, to measure one side of a join or to detect oversized groups.
"""
