"""Generic table operators: merge shapes, versioning, per-key selection.

They know nothing about hospitals; the plans compose them.
"""
