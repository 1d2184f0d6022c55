"""Operators for preparing language-model training data at corpus scale.

Each module holds one operator with its own docstring; ``queries`` applies
every operator to its whole table under production parameters.
"""
