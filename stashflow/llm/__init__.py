"""Operators that turn raw text into training data for language models.

Each module holds one operator as ``DataFrame -> DataFrame`` functions;
``jobs`` applies them to the tables of a corpus folder. Nothing outside this
package imports it.
"""
