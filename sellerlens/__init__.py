"""Seller analytics on Spark.

Turns the landed feeds of one marketplace seller (orders, sales, stock, product
cards, funnel, advertising, tariffs) into typed, merged tables, builds the
product-by-day mart from them and answers the report questions on top of it:
sales funnel, buyout rates, ad-cost allocation, logistics, storage and
acceptance fees, commission, margins and stock turnover.

Layout:

- ``sources``    reading landed feeds, envelopes and zipped CSV reports; the
                 versioned table store with atomic publishing.
- ``functions``  column helpers (timestamp parsing, rounding, latest-row merge).
- ``operators``  pure DataFrame -> DataFrame functions: loaders, key sets,
                 analytical views, the mart and the reports.
- ``plans``      jobs that wire operators to a data folder and a store:
                 full refresh, mart publishing, SQL registration, dashboard.
- ``streaming``  Structured Streaming merges of newly landed files.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
