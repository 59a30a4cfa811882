"""Built-in jobs over a directory of Parquet tables. Each takes ``(spark, data_dir)`` and returns a DataFrame.

The input directory is never modified: jobs that write data use a new shared scratch directory.
Monetary values stay exact decimals throughout and are cast to ``double`` only in the returned result.
"""

from tillstar.plans import audits, feed, increments, models, reports, star
from tillstar.plans.base import JOBS

__all__ = ["JOBS", "audits", "feed", "increments", "models", "reports", "star"]
