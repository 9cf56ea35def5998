"""shoplake: a Spark-native pipeline for a retail shop's sales feed.

Landed transaction records (JSON) and product catalog rows (CSV) are loaded
into raw tables partitioned by load date, cleaned and deduplicated into a
curated sales table and a product table, and served as reports: best-selling
products, average order value per customer, revenue per category and a set of
customer, product and data-quality analyses.

Every step is a DataFrame transformation that Catalyst plans and Spark runs
in parallel; the only I/O lives in :mod:`shoplake.sources`,
:mod:`shoplake.streaming` and :mod:`shoplake.plans.daily`.
"""

__version__ = "0.1.0"
