"""Operators for preparing language-model training text: scoring, filtering,
near-duplicate removal, decontamination and tokenising. Every operator takes
DataFrames and column names; the functions taking ``(spark, data_dir)`` apply
one to a whole table."""
