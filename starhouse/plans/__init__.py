"""Plans: star-schema builders, warehouse jobs, reports, audits and learning jobs.

Functions named after a job take ``(spark, data_dir)`` and return a DataFrame; the
builders they use take and return DataFrames.
"""
