"""Jobs: the operators assembled into runnable units that read the input
tables by name from a folder, write the layer tables they own and return a
DataFrame of their result. Each job function takes ``(spark, table_root)``."""
