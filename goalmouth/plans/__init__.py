"""Multi-step jobs that write data: landing, auditing, cleaning, loading, publishing and refreshing.

If no output folder is given, a job uses a new one under the cluster's shared folder.
"""
