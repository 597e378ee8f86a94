"""Runnable jobs: each takes a Spark session and the folder holding the source
tables (``<dir>/<table>.parquet``) and returns the job's result as a DataFrame.

Jobs that write (loads, ingest, snapshots, exports) put their tables in a fresh
folder under the session's checkpoint folder unless given a location, and
return what they wrote, read back.
"""
