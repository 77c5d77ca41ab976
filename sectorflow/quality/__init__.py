"""Data quality checks on requests, schedules, customs lines and mappings.

Most checks return their findings as a DataFrame.
"""
