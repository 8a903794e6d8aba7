"""Operators that prepare a text corpus for training language models.

Each module holds one operator; ``podium.llm.queries`` applies them to the tables of a folder.
"""
