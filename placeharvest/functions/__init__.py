"""Column expressions for text, URLs, times, markup, XPath and CSV."""
