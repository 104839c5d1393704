"""Operators for preparing language-model training data at cluster scale.

Each module holds one operator over DataFrames; :mod:`matchlytics.llm.queries`
applies them to whole tables.
"""
