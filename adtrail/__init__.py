"""Campaign analytics and attribution on Spark.

The package turns landed campaign-API responses (list pages, details and
daily statistics), web-analytics sessions and business conversions into a
campaign catalog, a typed daily metrics table and a per-campaign attribution
report.  Every job is a DataFrame-to-DataFrame function; tables are passed in
as DataFrames or read from a folder given by the caller.
"""

from adtrail.tables import Tables

__all__ = ["Tables"]
