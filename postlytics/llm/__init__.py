"""Preparation of text for training language models: duplicates, filters, mixing, packing.

Every module holds one operator as functions from DataFrames to DataFrames.
`queries` applies them to whole tables with the settings used in production.
"""
