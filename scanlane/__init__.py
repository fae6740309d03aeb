"""scanlane: Spark jobs for self-checkout supermarket data.

The library works on six store tables (accounts, products, shop_sessions,
cart_lines, payments, alerts) and on the raw API request log (api_requests).
Every operator is a function from DataFrames to DataFrames; jobs that change
the store publish a new version folder instead of changing files in place.
"""

__version__ = "0.1.0"
