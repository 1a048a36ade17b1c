"""Corpus preparation for language-model training: one operator per module.

Every operator takes and returns DataFrames, reads only the columns it names and keeps no
text on the Spark driver. Each module also has the ready-made job for a table folder.
"""
