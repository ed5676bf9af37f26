"""Named jobs: each reads the input tables of a data folder and returns a DataFrame.

Every job takes ``(spark, data_dir)`` plus keyword parameters with the
defaults the detector uses, and is lazy unless it must write (sinks,
checkpoints, models).
"""
