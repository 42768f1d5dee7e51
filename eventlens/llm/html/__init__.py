"""Main-text extraction using wrappers inferred from each host's pages.

``markup`` parses a page into a tree of tags and text, ``wrappers`` generalises pages into a
union-free regular expression, ``articles`` selects the wrapper slots that contain the article, and
``extraction`` runs these steps as Spark jobs.
"""
