"""Text preprocessing for LLM training: archive handling, extraction, filtering and tokenization.

Documents are rows with an integer ``doc_id`` and a ``text``; web pages have ``page_id``, ``url``
and ``html``. Extra columns may have any name: reporting functions ignore them, while filters and
transformations pass them through unchanged. Empty input produces empty output.
"""
