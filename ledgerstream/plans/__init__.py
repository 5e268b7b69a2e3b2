"""Complete jobs over a folder of tables.

Each public function takes ``(spark, data_dir)``, reads the tables it needs
from ``data_dir`` (``<name>.parquet``) and returns a DataFrame.  Jobs that
write (ingestion, appends, backfills, merges) work on copies of their target
tables in a fresh folder under the session's checkpoint folder, so that the
source folder is only ever read.
"""
