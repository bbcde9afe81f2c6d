"""Reusable relational building blocks for preparing and loading warehouse tables."""
