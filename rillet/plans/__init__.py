"""End-to-end jobs: each module holds pure DataFrame transforms and, for each
job, a runner taking ``(spark, tables_dir)`` that reads the input tables."""
