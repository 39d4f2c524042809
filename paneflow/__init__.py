"""paneflow: batch and streaming analytics jobs expressed as Spark DataFrame plans.

The package turns raw operational feeds (attendance sheets, bank statements,
food-order exports, retail, game and indoor-location message streams) into
reports.  Every job is a function from DataFrames (or a table folder) to a
DataFrame, so Catalyst plans the whole pipeline and rows never pass through
the Python driver.
"""

__version__ = "0.1.0"
