"""Composed plans: the warehouse layers and the runnable jobs built on them."""
