"""Dry runs and impact analysis for requested table drops.

The checks take a *plan*: the full inventory with a ``planned`` flag, as produced by
:func:`tablesweep.plans.drop_plan.mark_planned`. Nothing here drops a table or deletes a file.
"""
