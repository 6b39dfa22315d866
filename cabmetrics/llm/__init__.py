"""Operators for preparing text, chat and embedding data for language-model training.

Each module holds one operator as plain functions over DataFrames; ``queries`` applies them to a
folder of tables with production settings. Nothing else in the library depends on this package.
"""
