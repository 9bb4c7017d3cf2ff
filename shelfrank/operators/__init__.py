"""Relational building blocks: quality scores, ordering, recommendation, the
title index, search scorers, feeds and hot-key splitting."""
