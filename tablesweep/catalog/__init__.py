"""List and permanently drop tables in the live Spark catalog.

All operations run in the caller's session, and therefore with the caller's privileges.
"""
