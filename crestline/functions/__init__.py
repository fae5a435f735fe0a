"""Column expressions for splitting lines into fields and parsing numbers, dates and text."""
