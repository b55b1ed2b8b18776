"""Operators for preparing language-model training data.

Each module holds one operator on DataFrames; :mod:`mailsift.llm.jobs` applies them to a folder of tables.
"""
