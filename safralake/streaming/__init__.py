"""Incremental streaming jobs that keep tables up to date as files arrive.

Each job stores its tables and checkpoint under ``output``. Rerunning with the same directory reads
only new files. By default a job processes the available data and stops; with ``every`` it keeps
running. No job uses a watermark, because corrections must be applied however late they arrive.
Tables are batch logs, so each trigger writes only its own micro-batch, and Spark keeps no state
other than its checkpointed progress.
"""
