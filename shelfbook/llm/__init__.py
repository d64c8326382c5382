"""Jobs that prepare training data for language models from document, page and chat tables."""
