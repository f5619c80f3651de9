"""Operators over documents: any DataFrame with a ``text`` column.

``functions.words`` defines the tokenization rules. Ties are always broken by word, in code point order.
"""
