"""``spark-submit`` entry points of the core jobs.

Each script takes its paths and parameters as arguments; object-store
credentials come from the environment of the submitting process
(``LAKE_ACCESS_KEY``, ``LAKE_SECRET_KEY``) and are never printed.
"""
