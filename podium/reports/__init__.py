"""Analytical reports on a warehouse or the raw deliveries. Each returns a DataFrame.

Warehouse reports accept a directory or an open `Warehouse` of either variant. Speeches are
not deduplicated, means are unweighted and include zeros, and names are matched exactly.
"""
