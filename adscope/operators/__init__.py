"""Generic ``DataFrame -> DataFrame`` operators."""
