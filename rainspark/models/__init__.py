"""The boosted-tree rainfall model, its evaluation, and smaller diagnostic models."""
