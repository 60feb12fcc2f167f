"""DataFrame transformations shared across jobs.

All of them handle data skew, where a single key accounts for a large share of the rows.
"""
