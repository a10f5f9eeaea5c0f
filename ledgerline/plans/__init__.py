"""Batch jobs: staging models, the MRR mart and the reports built on them.

Every function here is a pure ``DataFrame -> DataFrame`` transformation;
reading and writing live in :mod:`ledgerline.sources`.
"""
