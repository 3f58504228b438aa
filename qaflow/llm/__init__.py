"""Operators that turn raw documents into language-model training data.

Every operator takes and returns DataFrames.  Python runs inside Spark tasks, on
Arrow batches; anything that grows with the data stays in shuffles or in tables
written to the shared folder named by ``spark.checkpoint.dir``.
"""
