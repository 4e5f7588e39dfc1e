"""End-to-end reports over a folder of input tables.

Every public function here takes ``(spark, data_dir)`` - a folder holding the
raw tables as ``<name>.parquet`` - plus optional output folders, and returns
a DataFrame.  Reports that also write files put them under ``out_dir`` or, by
default, a fresh folder below the session's shared checkpoint folder.
"""
