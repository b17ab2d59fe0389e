"""Models trained across all stores and products, using Spark ML and DataFrame aggregations.

Each job saves its model under ``models/<name>`` and its holdout metrics under ``quality/<name>``
in the database's target directory.
"""
