"""Operators for preparing language-model training data from a documents table.

Each module holds one operator with a general interface (any table, any
column names) and one report ``report(spark, tables_dir)`` that applies it
to the whole ``documents`` or ``embeddings`` table.  Nothing outside this
package imports it.
"""
