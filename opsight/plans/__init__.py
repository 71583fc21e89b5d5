"""End-to-end jobs over a data folder.

Every public function here takes ``(spark, data_dir)``: it reads the tables it
needs from ``data_dir`` with declared schemas, composes operators and returns
a DataFrame. Whole jobs also write their output tables; they take an
``output_dir`` (a fresh folder below the session's work root when omitted) and
return what they wrote, read back.
"""
