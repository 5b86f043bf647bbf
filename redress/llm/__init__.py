"""Operators for preparing language-model training data.

Each module holds one operator with a general DataFrame interface; ``queries``
applies them to a folder of tables. Nothing else in the library imports this
subpackage.
"""
