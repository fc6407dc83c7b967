"""Jobs: each reads a tables folder, runs operators with the standard report parameters and returns a DataFrame.

The ``*_SQL`` constants beside each job state its result in plain SQL over the same tables.
"""
