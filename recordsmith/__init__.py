"""recordsmith: schema-driven JSON ingest and review analytics on Spark.

Validate raw JSON records from files or a topic against a schema document, load typed rows and
error rows, and report on the loaded tables. See the README for the layout and how to run jobs.
"""
