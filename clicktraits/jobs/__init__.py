"""Jobs that read and write a project folder: preparation, features, embeddings, training and scoring.

Each module also exposes ``clicktraits.plans``-style queries that run its job from the input tables.
"""
