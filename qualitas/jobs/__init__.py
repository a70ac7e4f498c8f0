"""Ready-made quality jobs over the payments warehouse.

Each job takes a SparkSession and the folder holding the warehouse tables as
Parquet (``trade_flow``, ``trade_mirror``, ``merchant_profile``, ``merchant_daily``
and the rule catalog), and returns a DataFrame.
"""
