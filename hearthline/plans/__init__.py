"""The batch jobs. Each takes a session and a data folder and returns its result as a DataFrame.

A job that stores something also takes ``out_dir``. Without one it writes to a new folder inside
the cluster's shared folder.
"""
