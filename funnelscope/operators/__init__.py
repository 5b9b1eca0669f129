"""Reusable relational building blocks: reshaping, moments, regression, clustering."""
