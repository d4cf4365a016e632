"""Column expressions: tumbling windows and labels, the payload codec and sink encodings."""
