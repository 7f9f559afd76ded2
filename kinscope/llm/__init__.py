"""Operators that turn crawled text into training data for language models.

The rest of Kinscope does not depend on this subpackage.
"""
