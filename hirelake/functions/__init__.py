"""Column expressions: text, numbers, dates, pay, rule matching and text similarity."""

from pyspark.sql import Column

ColumnOrName = Column | str
