"""Analyses of the current catalogue and the rating feed.

Unless documented otherwise, functions expect tables deduplicated to one record per id.
"""
