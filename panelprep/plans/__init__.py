"""Jobs over the credit panel tables: each takes ``(spark, data_dir)`` and
returns a DataFrame, composing the operators of :mod:`panelprep.operators`."""
