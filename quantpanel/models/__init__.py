"""Numeric kernels fitted per ticker inside grouped pandas functions.

Spark shuffles the panel by ticker and hands each task one ticker's rows as a
pandas frame; these kernels fit and score that one series with NumPy.  A
ticker's rows are bounded by the length of its history (one row per day),
so no group grows with the size of the table.
"""
