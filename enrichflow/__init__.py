"""Incremental enrichment of CRM contacts on Spark.

A CRM's standard export lacks demographic and custom fields. This package detects changed contacts,
fetches their documents, flattens them and appends them to a history table. It also provides
maintenance jobs and reports for that table.
"""

__version__ = "0.2.0"
