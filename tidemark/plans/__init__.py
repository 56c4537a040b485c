"""The named queries and jobs, each a function of (spark, tables_dir, parameters...)."""
