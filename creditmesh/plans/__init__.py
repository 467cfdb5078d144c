"""Jobs over a folder of tables.

Each public job takes ``(spark, root)`` - the session and the folder holding the
``<table>.parquet`` inputs - plus keyword parameters with the defaults the daily
run uses, and returns a DataFrame. Jobs whose purpose is to publish a table also
write it (under ``out``, default the session's warehouse directory) and return it
read back from storage.
"""
