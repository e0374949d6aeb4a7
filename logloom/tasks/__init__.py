"""Python functions that process Arrow batches inside Spark tasks.

Each module registers itself to be pickled by value, so the package does not need to be installed on the executors.
"""
