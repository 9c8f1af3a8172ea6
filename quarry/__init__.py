"""quarry: data-mining jobs on Spark DataFrames (recommenders, categorical learners,
feature pipelines, statistics, record resolution, billing, readers and streaming)."""
