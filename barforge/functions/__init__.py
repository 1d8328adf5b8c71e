"""Column expressions shared by the operators: payload parsing, validity rules,
version ordering and time arithmetic. Everything here returns ``Column``s built
from ``pyspark.sql.functions`` so it stays inside whole-stage code generation."""
