"""Mix sources to target weights by allocating token budgets over a tree of groups and selecting documents to fill them.

All steps are DataFrame operations.
"""
