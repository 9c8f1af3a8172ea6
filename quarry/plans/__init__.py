"""Jobs bound to stored tables: functions of (spark, data_dir) returning DataFrames."""
