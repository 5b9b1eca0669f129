"""The analyses, each a set of DataFrame-to-DataFrame functions plus a whole job.

Modules: ``experiments`` (A/B tests), ``attribution`` (multi-touch credit and
acquisition cost), ``economics`` (spend-tier cost, value and budget),
``segmentation`` (basket and subscriber clustering), ``churn`` (churn models and
retention offers) and ``profiling`` (subscriber table profiling).
"""
