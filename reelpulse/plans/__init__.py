"""Jobs over the stored tables: each function takes ``(spark, root)``.

``root`` is the folder holding the tables as ``<name>.parquet``. Each job
returns a lazy DataFrame; nothing is collected to the driver.
"""
