"""Operators for preparing training text for language models at corpus scale."""
