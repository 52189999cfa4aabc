"""Equity analytics on Spark: landed price, statement, insider, snapshot and
vendor-page data turned into a daily per-company feature panel, fundamental
ratios, data-quality audits and boosted-tree price models."""

__version__ = "0.1.0"
