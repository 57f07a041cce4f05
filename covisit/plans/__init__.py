"""End-to-end jobs and named report queries.

Each report query takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` and returns a lazy DataFrame (the nightly jobs also write their
stores and outputs under a fresh folder of the session's shared folder).
"""
