"""Jobs that prepare text documents as training data for language models.

Every operator takes and returns DataFrames.  The ready-to-run jobs take
``(spark, tables_dir)`` and work on the whole ``documents`` table
(``doc_id, text, lang, source, n_chars``).
"""
