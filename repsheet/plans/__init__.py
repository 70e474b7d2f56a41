"""Runnable jobs: each function takes ``(spark, location)`` of the studio's tables and returns a DataFrame.

Jobs that change tables also accept ``output``: a new folder where the changed tables are written, never an
input folder.
"""
