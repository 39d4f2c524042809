"""Reusable DataFrame operators: co-grouping, lookups, sessions, panes.

Operators that need an order inside a group (sessions, every-N panes) split
each group into bounded blocks first, so one hot key never lands in a single
task.
"""
