"""Business reports and batch jobs.

Each report is a function of ``(spark, tables_dir)``: it reads the raw
tables it needs from ``tables_dir`` (``<name>.parquet`` each) and returns a
DataFrame.  Reports that write datasets put them in fresh folders under the
shared work folder (see ``lodestar.context``).  Where a report's result can
be stated as plain SQL, the module holds that SQL as a constant next to the
report, and the test suite checks the report against it in DuckDB.
"""
