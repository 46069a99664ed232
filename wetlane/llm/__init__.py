"""Text corpus preparation for language model training: filtering, deduplication, scoring and packing.

This package is standalone: it uses the library's generic operators, and no other package imports it.
See `wetlane.llm.documents` for how all operators handle nulls, duplicate rows and extra columns.
"""
