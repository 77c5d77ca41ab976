"""Column expressions for codes, numbers, names and dates.

Arguments typed ``str`` accept a column name or any SQL expression.
"""
