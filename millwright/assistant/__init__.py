"""The maintenance assistant: chunking and searching manuals, routing and answering messages."""
