"""Preparation of web-scale text for training language models.

Each module holds one operator over DataFrames and the job (`run_*`) that
applies it to the tables of a base folder.  Nothing else in the package
imports from here.
"""
