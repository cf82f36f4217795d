"""Entry points that run the library's jobs against a data directory.

Each plan takes ``(spark, data_dir)`` and returns a DataFrame. Plans that modify tables work on a
temporary copy and leave the directory unchanged. Each module has a companion ``<module>_sql`` with
equivalent DuckDB queries, used to verify the results independently.
"""

import datetime

# Default as-of date for plans that depend on the current date.
REPORTING_DATE = datetime.date(2025, 8, 15)
