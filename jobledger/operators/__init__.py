"""DataFrame operators of the jobs and parts reports, one concern per module."""
