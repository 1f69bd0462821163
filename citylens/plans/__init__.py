"""Whole runs of the reports and the named jobs that read a folder of tables."""
