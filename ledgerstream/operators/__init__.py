"""DataFrame -> DataFrame steps of the ingestion jobs and the analyses.

Every operator works on batch and streaming frames alike unless its
docstring says otherwise.
"""
